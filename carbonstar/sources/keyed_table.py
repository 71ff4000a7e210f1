"""A table that holds the latest version of every key and survives interrupted merges.

A merge only adds rows: those that are new or were recorded later than the stored
version of their key. Reading picks the latest version. Each write puts its rows
into a folder of its own under `<path>/rows` and counts only once its single small
file appears in `<path>/commits`. Stored files never change, so a merge that stops
anywhere leaves the table as it was. `compact` writes the current rows once more,
after which earlier folders are no longer read; they stay until someone removes
them. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from carbonstar.operators.quality import FACT_KEY, latest_versions

COMMIT_SCHEMA = "version long, write_id string, replaces boolean"


def _live_writes(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The last version, and the writes since the last one that replaced all rows; -1 and none before the first.

    The driver holds one short name for each merge since the last compaction.
    """
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits").orderBy("version").collect()
    except AnalysisException:
        return -1, []
    if not commits:
        return -1, []
    since = max(r["version"] for r in commits if r["replaces"])
    return commits[-1]["version"], [r["write_id"] for r in commits if r["version"] >= since]


def _stored(spark: SparkSession, path: str, schema: StructType, writes: list[str]) -> DataFrame:
    """All rows of the given writes, several versions of a key included."""
    rows = spark.read.schema(StructType([*schema.fields]).add("write_id", "string")).parquet(f"{path}/rows")
    return rows.where(F.col("write_id").isin(writes)).select(*schema.names)


def _write(rows: DataFrame, path: str, version: int, replaces: bool) -> None:
    """Store `rows`, then make them count."""
    write_id = f"w{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/rows/write_id={write_id}")
    rows.sparkSession.createDataFrame([(version, write_id, replaces)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def write_keyed_table(df: DataFrame, path: str) -> None:
    """Write a new table of one row per key; an existing table is an error."""
    if _live_writes(df.sparkSession, path)[1]:
        raise FileExistsError(path)
    _write(df, path, 0, replaces=True)


def read_keyed_table(spark: SparkSession, path: str, schema: StructType | None = None, key: list[str] | None = None) -> DataFrame:
    """The table's current rows."""
    if schema is None:
        schema = StructType([f for f in spark.read.parquet(f"{path}/rows").schema if f.name != "write_id"])
    writes = _live_writes(spark, path)[1]
    rows = _stored(spark, path, schema, writes)
    return rows if len(writes) == 1 else latest_versions(rows, key or FACT_KEY)


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, key: list[str] | None = None) -> None:
    """Upsert a batch; the first one creates the table.

    The latest row per key of the batch is added when its key is new or when it
    was recorded later than the stored row. Merging a batch again adds nothing.
    """
    key = key or FACT_KEY
    incoming = latest_versions(batch, key)
    version, writes = _live_writes(spark, path)
    if not writes:
        write_keyed_table(incoming, path)
        return
    held = _stored(spark, path, incoming.schema, writes).groupBy(*[F.col(c).alias(f"_held_{c}") for c in key]).agg(F.max("recorded_at").alias("_held_at"))
    same = F.col("recorded_at") <= F.col("_held_at")
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_held_{c}"))
    _write(incoming.join(held, same, "left_anti"), path, version + 1, replaces=False)


def compact(spark: SparkSession, path: str, key: list[str] | None = None) -> None:
    """Store the current rows alone, so that reading no longer meets superseded ones."""
    version, writes = _live_writes(spark, path)
    if len(writes) > 1:
        _write(read_keyed_table(spark, path, key=key), path, version + 1, replaces=True)
