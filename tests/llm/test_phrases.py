"""Collocations against a plain version on made-up texts."""

import random
import re
from collections import Counter

import pytest

from carbonstar.llm import phrases


def plain_collocations(rows, least, longest):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = set()
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            inside = any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                score, k = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, of[p[:k]], of[p[k:]], totals[lang], score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["The", "of", "a", "New", "York", "é", "x\x00y", "ÀB", "run", "\x0e", "-", "n't", "字", "city"]
    texts = [None, "", " \t ", ".,;", "a " * 3000, "One. Two"]
    for _ in range(300):
        text = "".join(rng.choice([*words, "in New York City", "the run of"]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ", ", "  "]) for _ in range(rng.randint(1, 60)))
        texts += [text] * rng.choice([1, 1, 1, 3])
    return [(t, rng.choice(["en", "en", "fr", None, "a\nb"])) for t in texts]


@pytest.mark.parametrize(("least", "longest"), [(10, 5), (3, 3)])
def test_collocations_equal_plain_counts(spark, rows, least, longest, monkeypatch):
    monkeypatch.setattr(phrases, "STRIPE_BYTES", 5000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int").repartition(5)
    found = phrases.collocations(docs, least, longest)
    assert found.columns == ["lang", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 10
    assert set(got) == plain_collocations(rows, least, longest)


def test_stripes_hold_only_phrases_that_can_be_frequent(spark, monkeypatch):
    made, rows_from_text = [], phrases.rows_from_text

    def watched(docs, schema, *args, **kwargs):
        rows = rows_from_text(docs, schema, *args, **kwargs)
        if "stripe" in schema:
            made.extend(r["stripe"].split("\n")[1] for r in rows.select("stripe").collect())
        return rows

    monkeypatch.setattr(phrases, "rows_from_text", watched)
    words = [f"w{i}" for i in range(40)]  # each is frequent, as are the pairs of neighbours, but few other pairs and no three words
    texts = [f"{a} {b}." for a in words for b in words] + [f"{a} {b}. " * 50 for a, b in zip(words, words[1:], strict=False)]
    texts += [f"{a} {b} {c}." for a, b, c in zip(words, words[1:], words[2:], strict=False)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").coalesce(1)
    found = phrases.collocations(docs, least=50).collect()
    assert {r["phrase"] for r in found} == {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}
    assert {p for p in made if p} == set(words[:-1])


def test_a_task_sends_each_stripe_once(spark, monkeypatch):
    made, rows_from_text = [], phrases.rows_from_text

    def watched(docs, schema, *args, **kwargs):
        rows = rows_from_text(docs, schema, *args, **kwargs)
        if "stripe" in schema:
            made.append([r["stripe"] for r in rows.select("stripe").collect()])
        return rows

    monkeypatch.setattr(phrases, "rows_from_text", watched)
    monkeypatch.setattr(phrases, "STRIPE_BYTES", 100)  # so that the task counts its texts in many parts
    docs = spark.createDataFrame([("new york city. a b", "en")] * 200, "text string, lang string").coalesce(1)
    found = phrases.collocations(docs, least=100).collect()
    assert {(r["phrase"], r["a"]) for r in found} == {("new york city", 200), ("a b", 200)}
    assert len(made) == 2
    assert all(len(stripes) == len(set(stripes)) for stripes in made)


def test_tasks_send_stripes_before_they_hold_too_many():
    import pyarrow as pa

    counted = [pa.table({"stripe": ["1", "2"], "next": ["x", n], "count": [1, 2]}) for n in "yyyzuvw"]
    sent = [{r["stripe"]: dict(zip(r["nexts"].split("\n"), r["counts"], strict=True)) for r in b.to_pylist()} for b in phrases.task_stripes(iter(counted), together=5)]
    assert sent == [{"1": {"x": 5}, "2": {"y": 6, "z": 2, "u": 2}}, {"1": {"x": 2}, "2": {"v": 2, "w": 2}}]


def test_stripes_merge_across_batches():
    import pyarrow as pa

    stripes = [("1", ["x", "y"], [1, 2]), ("1", ["y"], [5]), ("2", ["x"], [1]), ("2", ["x", "z"], [1, 1]), ("2", ["z"], [9])]
    batches = [pa.RecordBatch.from_pylist([{"stripe": s, "nexts": "\n".join(n), "counts": c}]) for s, n, c in stripes]
    merged = [r for b in phrases.merge_stripes(iter(batches), 2, together=1) for r in b.to_pylist()]
    assert [(m["stripe"], m["total"], dict(zip(m["nexts"], m["counts"], strict=True))) for m in merged] == [("1", 8, {"y": 7}), ("2", 12, {"x": 2, "z": 10})]


def test_ranks_and_empty_tables(spark):
    docs = spark.createDataFrame([("b c. b c. x a. x a. d", "en")] * 3, "text string, lang string")
    top = phrases.top_collocations(phrases.collocations(docs, least=2), top=1).collect()
    assert [(r["rank"], r["phrase"], r["score"]) for r in top] == [(1, "b c", 4500)]
    assert phrases.top_collocations(phrases.collocations(docs.limit(0), least=2)).count() == 0
