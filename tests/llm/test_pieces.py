"""Sampled encoding of made-up texts with the installed piece model."""

import math
from collections import Counter

import pytest
import sentencepiece

from carbonstar.llm import pieces

ODD = ["", " ", "  a  b\n\tc ▁ x ▁▁", "日本語 🎉 é \x00", "x" * 30_000, "a b", "a b"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def test_decoding_returns_every_text(model):
    vocabulary, sp = pieces.Vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, ids in zip(ODD, pieces.encode(vocabulary, ODD, range(len(ODD))), strict=True):
        assert vocabulary.decode(ids.tolist()) == text == sp.decode(ids.tolist())


def test_samples_follow_the_path_weights(model):
    vocabulary = pieces.Vocabulary(model)
    word, known = "▁then", {vocabulary.as_bytes[i].decode(errors="replace").replace(" ", "▁"): i for i in range(259, 32_000)}

    def paths(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                for tail, weight in paths(rest[n:]):
                    yield (known[rest[:n]], *tail), weight + vocabulary.weights[known[rest[:n]]]

    weights = {p: math.exp(w) for p, w in paths(word)}
    draws = 40_000
    seen = Counter(tuple(ids.tolist()) for ids in pieces.encode(vocabulary, ["then"] * draws, range(draws)))
    total = sum(weights.values())
    for path, weight in weights.items():
        p = weight / total
        assert abs(seen[path] / draws - p) < 5 * math.sqrt(p * (1 - p) / draws) + 1e-4


def test_rows_are_reproducible_whatever_stands_beside_them(spark, model):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None, "some more words to be cut"])], "doc_id long, text string")
    one = {r["doc_id"]: r for r in pieces.encode_documents(docs.repartition(1), model).collect()}
    many = {r["doc_id"]: r for r in pieces.encode_documents(docs.repartition(5), model).collect()}
    assert one == many and all(r["lossless"] for r in one.values()) and len(one) == 9
    assert pieces.encode_documents(docs.limit(0), model).count() == 0
