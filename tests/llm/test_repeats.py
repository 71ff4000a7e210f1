"""Removal of repeated passages against a plain version, on made-up texts."""

import random

import pytest

from carbonstar.llm import repeats


def plain_removal(rows, length):
    first = {}
    data = [(repeats.LAST if key is None else key, (text or "").encode()) for key, text in rows]
    for order, text in data:
        for i in range(len(text) - length + 1):
            part = text[i : i + length]
            first[part] = min(order, first.get(part, order))
    out = []
    for (key, _), (order, text) in zip(rows, data, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < order:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not before for g, before in zip(gone, [0, *gone], strict=False))
        out.append((key, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["the", "of", "é", "字", "passage", "x\x00y", "\x00\x00", "and", "more", "text"] + [f"w{i}" for i in range(500)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    license_line, long = prose(30), prose(400)
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "a" * 700, "\x00" * 120, "\x00" * 60, long, long, long[:300] + prose(40) + long[290:]]
    texts += [prose(rng.randint(0, 40)) + license_line + prose(rng.randint(0, 40)) for _ in range(60)] + [long] * 5
    texts += [long[i : i + 50] + "!" + long[i + 1 : i + 50] for i in range(0, 900, 97)]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("odd", [False, True])
def test_removed_bytes_equal_those_of_a_plain_search(spark, rows, odd, monkeypatch):
    monkeypatch.setattr(repeats, "SORT_BYTES", 20_000)
    if odd:  # repeated rows, keys with several texts, rows without a key
        rows = rows + rows[9:14] + [(rows[9][0], rows[20][1]), (None, rows[20][1]), (None, rows[21][1]), (None, rows[9][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kept int").repartition(4)
    found = repeats.remove_repeats(docs)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted(((*r[:4], bytes(r[4])) for r in found.collect()), key=str) == plain_removal(rows, 50)


def test_a_table_without_rows(spark, rows):
    assert repeats.remove_repeats(spark.createDataFrame(rows[:1], "doc_id long, text string").limit(0)).count() == 0
