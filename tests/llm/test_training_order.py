"""Training order of made-up texts."""

import numpy as np
import pytest
import tiktoken

from carbonstar.llm import training_order as order


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 63, 64, 65, 1000, 4097])
def test_every_rank_has_its_own_slot(n):
    slots = order.permute(np.arange(n), n, key=7)
    assert sorted(slots.tolist()) == list(range(n))
    if n >= 1000:
        assert (slots != order.permute(np.arange(n), n, key=8)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(n), slots)[0, 1]) < 0.1


def test_word_by_word_tokens_equal_those_of_the_whole_text():
    ranks = order.read_ranks()
    encode, _ = order.token_encoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=order.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ["", " ", "a  b", "it's here \n now", " lead and trail ", "x\n\ny z w  \t q", "日本 語 1 2  3", "a   b"]:
        assert np.frombuffer(encode(text), np.uint16).tolist() == plain.encode_ordinary(text), text


def test_a_million_blanks_are_encoded():
    encode, _ = order.token_encoder(order.read_ranks())
    assert encode("a" + " " * 1_000_000 + "b").endswith(encode(" b"))


def test_shards_give_every_sequence_back_from_any_slot(spark, tmp_path):
    rows = [(i, f"text number {i} " * (i % 9)) for i in range(300)] + [(None, None), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    ranks, path = order.read_ranks(), str(tmp_path / "order")
    places = order.write_training_order(order.sequences(docs, ranks, length=16), path, order=3, shard_slots=50).collect()
    read = list(order.read_training_order(path))
    assert sorted(p["slot"] for p in places) == list(range(len(read)))
    assert all(p["byte_offset"] == p["slot"] % 50 * 32 and p["shard"] == p["slot"] // 50 for p in places)
    assert list(order.read_training_order(path, start=123)) == read[123:]
    encode, mark = order.token_encoder(ranks)
    whole = {}
    for p in sorted(places, key=lambda p: p["part"]):
        if p["doc_id"] != 5:
            whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + read[p["slot"]][: 2 * p["n_tokens"]]
    assert whole == {i: encode(t or "") + mark for i, t in rows if i != 5}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert order.write_training_order(order.sequences(docs, order.read_ranks(), 16), str(tmp_path / "none")).count() == 0
    assert list(order.read_training_order(str(tmp_path / "none"))) == []
