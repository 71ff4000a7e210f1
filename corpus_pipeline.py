"""From raw documents to training pieces, in five stages.

Each stage takes (spark, docs, root), where root is the folder of the tables, and
works on all that the stage before it kept. All but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm import decontamination, ngram_join, pieces, quality, secrets
from carbonstar.llm.texts import read_table
from carbonstar.sources.workspace import run_dir, session_setting


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_on_labels(spark, docs, root))


def different_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials and keys in the texts."""
    masked = secrets.mask_secrets(docs, secrets.fit_network(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add sampled pieces."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", different_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scans", masked_documents),
    ("SentencePiece encoding", encoded_documents),
]


#: Documents handed to Python at once. With Spark's 10,000, two tasks hold over 300 MB more.
BATCH_ROWS = 1000


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's `documents`; each one's result is written and read again."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
            stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
