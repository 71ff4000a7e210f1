"""The corpus pipeline over the small tables."""

import os

import corpus_pipeline
from carbonstar.llm import secrets


def test_every_stage_takes_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "piece_ids", "n_pieces", "lossless"]
    rows = out.collect()
    assert 0 < len(rows) < docs.count() and all(r["lossless"] for r in rows)
    assert not any(secrets.base_spans(r["text"]) for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_each_filter_drops_what_it_should(spark, tmp_path):
    root = str(tmp_path / "root")
    os.makedirs(root)
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prose = [r["text"] for r in spark.read.parquet(f"{source}/labels.parquet").where("quality = 1 and toxic = 0").join(spark.read.parquet(f"{source}/documents.parquet"), "doc_id").orderBy("doc_id").limit(40).collect()]
    question = spark.read.parquet(f"{source}/benchmark.parquet").orderBy("item_id").first()["text"]
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    rows = [(10_000 + i, t) for i, t in enumerate(prose)] + [(20_000, prose[3]), (20_001, f"{prose[5]} {question} {prose[6]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def ids(stage, of=docs):
        return {r["doc_id"] for r in stage(spark, of, root).collect()}

    every = {i for i, _ in rows}
    assert every - ids(corpus_pipeline.different_documents) >= {20_000}
    assert 10_003 in ids(corpus_pipeline.different_documents)
    assert 20_001 in every - ids(corpus_pipeline.unleaked_documents)
    labelled = spark.read.parquet(f"{source}/documents.parquet")
    kept, labels = ids(corpus_pipeline.good_documents, labelled), spark.read.parquet(f"{source}/labels.parquet").collect()
    good, bad = ({r["doc_id"] for r in labels if r["quality"] == q} for q in (1, 0))
    assert len(good & kept) > 0.9 * len(good) and len(bad & kept) < 0.3 * len(bad)
