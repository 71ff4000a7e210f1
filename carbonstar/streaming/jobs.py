"""Streaming jobs: running office totals, monthly trip counts with a lateness
cutoff, weekly ingestion monitoring, deduplication, validation and the
current version of every emission.

Each job reads emission facts with a file stream source (a folder, or a
glob, where new files land), keeps its progress in a checkpoint folder and
runs until the available input is consumed. Calling a job again with the
same output folder resumes where it stopped.

Restarts neither lose nor double-count rows:

* aggregations keep their state in the checkpoint and publish the complete
  result of each micro-batch to a folder named after the batch, so a batch
  that is run again rewrites its own folder;
* the appending sinks (`foreachBatch`) are idempotent per batch: a batch
  writes only its own partitions, with dynamic partition overwrite, and
  deduplication and merging compare against what earlier batches stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from carbonstar.functions.measures import (
    MICROS_PER_DAY,
    day_start_micros,
    is_number,
    micros,
    month_label,
    tonnes,
)
from carbonstar.operators.quality import (
    FACT_COLUMNS,
    classify_facts,
)
from carbonstar.operators.selection import kind_is, kind_known
from carbonstar.operators.skew import spread_folders
from carbonstar.sources.keyed_table import merge_latest, read_keyed_table
from carbonstar.sources.star import RawStar, type_fact
from carbonstar.vocab import EQUIPMENT, MISSION

FACT_SCHEMA = (
    "emission_id bigint, person_id bigint, date_id bigint, kind string, amount_kg string, recorded_at timestamp"
)


def file_as_glob(path: str) -> str:
    """A glob matching exactly one file, so that a table stored as one file can
    be consumed by a file stream source (which watches folders or globs)."""
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def fact_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw emission facts as a stream, from Parquet files under `source`."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source).select(*FACT_COLUMNS)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _publish_complete(path: str):
    """foreachBatch sink for complete output: each batch writes its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def read_latest_publication(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The result published by the last completed micro-batch; no rows before the first."""
    all_batches = _read_or_none(spark, path)
    if all_batches is None:
        return spark.createDataFrame([], schema)
    last = all_batches.agg(F.max("batch").alias("batch"))
    return all_batches.join(last, "batch", "left_semi").drop("batch")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ----------------------------------------------------------- aggregations --

def stream_office_totals(
    spark: SparkSession, source: str, personnel: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running trip and equipment tonnes per stored office as facts arrive
    (every matching personnel row counts). Returns the latest totals.

    The stream keeps exact sums per employee; offices are looked up when a batch
    is published, so an employee with very many facts is one row by then."""
    facts = type_fact(fact_stream(spark, source, max_files_per_trigger).where(kind_known() & F.col("person_id").isNotNull()))
    kinds = {"mission": MISSION, "equipment": EQUIPMENT}
    sums = facts.groupBy("person_id").agg(*[F.sum(F.when(kind_is(k), F.col("kg_co2e"))).alias(name) for name, k in kinds.items()])
    path = f"{out_dir}/office_totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.join(personnel.select("person_id", "office"), "person_id").groupBy("office").agg(
            *[F.coalesce(tonnes(F.sum(name)), F.lit(0.0)).alias(f"{name}_t") for name in kinds]
        )
        _publish_complete(path)(totals, batch_id)

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish), f"{out_dir}/_checkpoint")
    schema = StructType([personnel.schema["office"]]).add("mission_t", "double").add("equipment_t", "double")
    return read_latest_publication(spark, path, schema)


def stream_monthly_missions_cutoff(
    spark: SparkSession,
    source: str,
    calendar: DataFrame,
    out_dir: str,
    late_days: int = 45,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly trip counts, rows recorded `late_days` days or more after the
    end of their emission day counted apart as late. The verdict depends only
    on each row's own values, so no row is ever dropped for arriving late."""
    facts = fact_stream(spark, source, max_files_per_trigger).where(kind_is(MISSION))
    days = calendar.select("date_id", "emission_date")
    rows = facts.join(days, "date_id")
    late = micros("recorded_at") >= day_start_micros("emission_date") + F.lit((late_days + 1) * MICROS_PER_DAY)
    counts = rows.groupBy(month_label("emission_date").alias("month")).agg(
        F.count(F.when(~late, F.lit(1))).alias("missions"),
        F.count(F.when(late, F.lit(1))).alias("late"),
    )
    path = f"{out_dir}/monthly_missions"
    _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_complete(path)), f"{out_dir}/_checkpoint")
    return read_latest_publication(spark, path, counts.schema)


def stream_arrivals_weekly(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows and readable measures per week of arrival (Monday 00:00 UTC) and
    stored kind. Windows are fixed 7-day spans from an epoch-aligned Monday,
    so every row falls in exactly one, however late it arrives."""
    facts = fact_stream(spark, source, max_files_per_trigger)
    weekly = facts.groupBy(F.window("recorded_at", "7 days", "7 days", "4 days").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_number("amount_kg"), F.lit(1))).alias("valid"),
    )
    out = weekly.select(F.col("w.start").alias("week_start"), "kind", "rows", "valid")
    path = f"{out_dir}/arrivals_weekly"
    _run(out.writeStream.outputMode("complete").foreachBatch(_publish_complete(path)), f"{out_dir}/_checkpoint")
    return read_latest_publication(spark, path, out.schema)


# -------------------------------------------------------- appending sinks --

def _period_index(granularity: str, ts: str = "recorded_at"):
    """yyyyMM (month) or yyyyMMdd (day) of a timestamp in UTC, whatever the
    session time zone."""
    day = F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
    if granularity == "day":
        return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
    if granularity == "month":
        return (F.year(day) * 100 + F.month(day)).cast("int")
    raise ValueError("granularity is 'month' or 'day'")


def stream_fact_dedup(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    granularity: str = "month",
) -> DataFrame:
    """Append each distinct fact row once, however far apart its copies arrive.

    Copies agree on recorded_at, so the output is partitioned by its month
    (or day, with granularity='day', for steady streams whose batches span a
    few days) and a batch compares its rows only with the stored rows of the
    same periods (a semi-join that prunes partitions); no per-row state is
    kept.
    """
    path = f"{out_dir}/distinct_facts"

    def append_new(batch: DataFrame, batch_id: int) -> None:
        # Rows without a time have period 0.
        rows = batch.dropDuplicates().withColumn("period", F.coalesce(_period_index(granularity), F.lit(0)))
        periods = batch.select(_period_index(granularity)).distinct().count()
        stored = _read_or_none(spark, path)
        if stored is not None:
            earlier = stored.where(F.col("batch") < batch_id).join(rows.select("period").distinct(), "period", "left_semi")
            same = rows["period"] == earlier["period"]
            for c in FACT_COLUMNS:
                same = same & rows[c].eqNullSafe(earlier[c])
            rows = rows.join(earlier, same, "left_anti")
        (
            spread_folders(rows.withColumn("batch", F.lit(batch_id)), "period", periods)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "batch")
            .parquet(path)
        )

    _run(fact_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(append_new), f"{out_dir}/_checkpoint")
    stored = _read_or_none(spark, path)
    return stored.select(*FACT_COLUMNS) if stored is not None else spark.createDataFrame([], FACT_SCHEMA)


def stream_quarantine(
    spark: SparkSession, source: str, dims: RawStar, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate facts as they arrive (the same rules as the batch validation):
    append typed accepted rows to `<out_dir>/accepted` and raw rejected rows
    with their reason to `<out_dir>/quarantine`. Returns the quarantine."""
    accepted_path = f"{out_dir}/accepted"
    quarantine_path = f"{out_dir}/quarantine"

    def validate(batch: DataFrame, batch_id: int) -> None:
        checked = classify_facts(dims, batch).withColumn("batch", F.lit(batch_id)).cache()
        try:
            good = type_fact(checked.where(F.col("reason").isNull())).withColumn("batch", F.lit(batch_id))
            bad = checked.where(F.col("reason").isNotNull())
            for df, p in ((good, accepted_path), (bad, quarantine_path)):
                df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(p)
        finally:
            checked.unpersist()

    _run(fact_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(validate), f"{out_dir}/_checkpoint")
    stored = _read_or_none(spark, quarantine_path)
    cols = [*FACT_COLUMNS, "reason"]
    if stored is None:
        return spark.createDataFrame([], FACT_SCHEMA + ", reason string")
    return stored.select(*cols)


def stream_latest_version(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert arriving rows into a table keyed by (kind, emission_id): a row
    replaces the stored one only when it was recorded later. Replays change
    nothing."""
    path = f"{out_dir}/current_facts"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, path, batch)

    _run(fact_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert), f"{out_dir}/_checkpoint")
    if _read_or_none(spark, f"{path}/commits") is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return read_keyed_table(spark, path, spark.createDataFrame([], FACT_SCHEMA).schema).select(*FACT_COLUMNS)
