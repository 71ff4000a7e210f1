"""Ranked search against all pairs, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from carbonstar.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    counted = [(key, Counter(plain_terms(t))) for key, t in docs]
    counted = [(key, of, sum(of.values())) for key, of in counted if of]
    documents, words = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, of, _ in counted for t in of)
    out = []
    for item, text in items:
        scored = []
        for key, of, n in counted:
            m = 10 + 90 * n * documents // words
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * of[t] // (1000 * of[t] + 8 * m))
                for t in set(plain_terms(text)) if t in of
            )
            if score > 0:
                scored.append((-score, key is None, key or 0))
        out += [(item, rank, None if none else key, -s) for rank, (s, none, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    words = [*"The of and é 字 x-y a1 _b X".split(), *(f"w{i}" for i in range(300))]
    texts = [None, "", "?!", "The", "the " * 5000] + [" ".join(words[int(rng.paretovariate(0.5)) % len(words)] for _ in range(rng.randint(1, 90))) for _ in range(400)]
    texts += texts[30:60] + [texts[7]] * 40
    return list(enumerate(texts)) + [(None, texts[7]), (9, texts[9])]


@pytest.mark.parametrize("block", [1_000_000, 900])
def test_ranks_equal_those_of_all_pairs(spark, docs, block, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    items = [(i, docs[i * 13 % 400][1]) for i in range(20)] + [(20, "unheard"), (21, None), (3, "w1 W1 w2"), (None, "the of")]
    made = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search.search(made, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 10)


def test_tables_without_rows(spark, docs):
    made, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.search(made.limit(0), asked).count() == search.search(made, asked.limit(0)).count() == 0


def test_far_balls_are_not_read():
    rng = np.random.default_rng(5)
    groups = np.repeat(np.arange(64), 64)  # each group of documents has terms of its own
    term = (groups[:, None] * 8 + np.sort(rng.permuted(np.tile(np.arange(8), (len(groups), 1)), axis=1)[:, :6], axis=1)).ravel()
    values = rng.integers(900, 1000, len(term))
    tree = search.BallTree(np.arange(0, len(term) + 1, 6), term, values, np.full(64 * 8, 5))
    weights = np.zeros(64 * 8, np.int64)
    weights[80:88] = 5
    best = []

    def found(rows, scores):
        best.extend(scores.tolist())
        return sorted(best)[-10] if len(best) >= 10 else 1

    read = tree.search(weights, 1, found)
    every = (weights[term] * values).reshape(-1, 6).sum(axis=1)
    assert sorted(best)[-10:] == sorted(every.tolist())[-10:]
    assert read < 40
