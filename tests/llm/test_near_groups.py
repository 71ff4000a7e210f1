"""The n-gram join, decontamination and fingerprints on made-up texts."""

import hashlib
import random

import pytest

from carbonstar.llm import decontamination, fingerprints, ngram_join

WORDS = [f"w{i}" for i in range(400)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(8), [None, "", " \n ", "one", "One", "one two", "two one", "x y z w", "é é é é é"]
    passage = rng.choices(WORDS, k=60)
    for size in (5, 9, 20, 60, 150, 400):
        for _ in range(6):
            words = rng.choices(WORDS, k=size)
            texts += [" ".join(edited(rng, words, rng.randint(0, max(1, size // 25)))) for _ in range(7)]
    texts += [" ".join([*passage, *rng.choices(WORDS, k=rng.randint(5, 80))]) for _ in range(60)]
    return list(enumerate(texts)) + [(3, "one"), (70, texts[70])]


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_groups_equal_those_of_all_pairs(spark, rows, n, percent):
    def shingles(text):
        words = bytes(text or "", "utf-8").lower().split()
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)


def test_rows_by_segment_stay_small_and_every_pair_meets(spark):
    rng = random.Random(4)
    segments = {i: sorted(rng.sample(range(300), k)) for i, k in enumerate((1, 2, 40, 200, 290))}
    found = ngram_join.by_segment(spark.createDataFrame(list(segments.items()), "set long, segments array<long>")).collect()
    before = {(r["set"], r["segment"]): set(r["before"]) for r in found}
    assert set(before) == {(i, s) for i, of in segments.items() for s in of}
    assert max(map(len, before.values())) == ngram_join.EARLIER
    for a in segments:
        for b in segments:
            common = sorted(set(segments[a]) & set(segments[b]))
            met = [s for s in common if not before[a, s] & before[b, s]]
            assert met[:1] == common[:1]


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    kept = ngram_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 3} <= set(ids) and 4 not in ids
    assert ngram_join.drop_near_copies(docs.limit(0)).count() == 0


def test_changed_questions_are_found_and_inconsistent_ones_are_not(spark):
    question = "A farmer named Oskar sells 12 crates with 30 apples each and keeps 12 apples, how many apples does he sell in 3 days?"
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (4, question)], "item_id long, text string")
    other = question.replace("Oskar", "Maria").replace("12", "17").replace("30", "8")
    docs = [(1, f"Some words first. {question} More words."), (2, f"Intro: {other}"), (3, question.replace("12", "17", 1)), (4, None), (5, "A farmer sells apples."), (None, question), (2, f"Intro: {other}")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in found} == {(1, 1, True), (2, 1, False), (None, 1, True)}
    assert decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items.limit(0)).count() == 0


def test_fingerprints_follow_order_and_edits(spark):
    rng = random.Random(9)
    words = rng.choices(WORDS, k=600)
    moved = [*words[300:], *words[:300]]
    backwards = [w for i in range(0, 600, 6) for w in words[594 - i : 600 - i]]
    texts = [" ".join(t) for t in (words, edited(rng, words, 6), moved, backwards, rng.choices(WORDS, k=600))] + [" ".join(words), "", None, "a", "the the " * 3000, "字" * 500]
    df = spark.createDataFrame([(i, t, texts[0]) for i, t in enumerate(texts)], "doc_id long, text string, other string").fillna("")
    df = fingerprints.add_signs(fingerprints.add_signs(df, "text", "signs"), "other", "others")
    near = dict(df.select("doc_id", fingerprints.likeness("signs", "others")).collect())
    assert near[0] == near[5] == 1 and near[1] > 0.7 > near[2] > near[3] > near[4] - 0.02
    assert near[6] == near[7] == 0
    signs = dict(df.select("doc_id", fingerprints.written("signs")).collect())
    assert signs[0] == signs[5] and signs[6] == signs[7] == "" and signs[9] and signs[10]


def test_the_next_text_is_found_across_ranges(spark, tmp_path):
    rng = random.Random(10)
    ids = rng.sample(range(10_000), 57)
    rows = [(i, rng.choice([None, "", "é" * (i % 7), f"text {i} of the test"]), "x") for i in ids]
    path = str(tmp_path / "root")
    spark.createDataFrame(rows, "doc_id long, text string, signs string").write.parquet(f"{path}/documents.parquet")
    docs = spark.read.parquet(f"{path}/documents.parquet").fillna("", "text").select("doc_id", "text")
    text, order = {i: t or "" for i, t, _ in rows}, sorted(ids, reverse=True)
    following = {i: text[j] for i, j in zip(order, order[1:] + order[:1], strict=True)}
    for size in (1, 5, 1000):
        assert dict(fingerprints.with_next_text(docs, bucket_rows=size).select("doc_id", "next_text").collect()) == following
    found = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.fingerprints_report(spark, path).collect()}
    for i, t in text.items():
        half = len(t) // 2
        assert found[i] == hashlib.sha256((t[: len(t) - half] + following[i][:half]).encode()).hexdigest()
