"""Streams that stay right when rows are restated or arrive in any order.

Both jobs read folders where new files land, run until the input is consumed, and
resume from their checkpoint when called again with the same output folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbonstar.functions.measures import micros, parse_kg, tonnes
from carbonstar.operators.quality import FACT_COLUMNS, FACT_KEY
from carbonstar.operators.selection import kind_is, kind_known
from carbonstar.plans.inventory import clean_staff
from carbonstar.sources.star import raw_schema, type_fact
from carbonstar.streaming.jobs import FACT_SCHEMA, _publish_complete, _read_or_none, _run, fact_stream, read_latest_publication
from carbonstar.vocab import EQUIPMENT, MISSION

DIFFERENCE = "kind string, person_id string, sign int, kg string"
#: Emissions with neighbouring ids share one entry of the state, as starting Python for each alone would cost more.
IDS_PER_STATE = 64
VERSIONS = "ids array<bigint>, at array<bigint>, people array<string>, kg array<string>"


def _differences(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """What a batch changes: the old version of each restated emission is taken back, the new one added."""
    held = {i: version for i, *version in zip(*state.get, strict=True)} if state.exists else {}
    newest = dict(held)
    for rows in batches:
        people = rows["person_id"].astype(object).where(rows["person_id"].notna(), None)
        for i, *version in zip(rows["emission_id"].tolist(), rows["at"].tolist(), people, rows["kg"], strict=True):
            if i not in newest or version[0] > newest[i][0]:
                newest[i] = version
    changed = [i for i, version in newest.items() if version is not held.get(i)]
    if changed:
        state.update((list(newest), *map(list, zip(*newest.values(), strict=True))))
        signed = [(-1, held[i]) for i in changed if i in held] + [(1, newest[i]) for i in changed]
        yield pd.DataFrame([(key[0], who, sign, kg) for sign, (_, who, kg) in signed], columns=["kind", "person_id", "sign", "kg"])


def stream_office_deltas(
    spark: SparkSession, source: str, personnel: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tonnes per office with every emission counted once, in its current version. Returns the latest totals.

    The stream's state holds the current version of each emission. A batch yields
    signed differences for the emissions that it changes, so its cost follows the
    batch and not the table. Differences are added to the totals per employee that the
    batch before published; offices are looked up from those. A batch that runs again
    starts from the same state and rewrites its own folders.
    """
    facts = type_fact(fact_stream(spark, source, max_files_per_trigger).where(kind_known()))
    versions = facts.select(
        *FACT_KEY, micros("recorded_at").alias("at"), F.col("person_id").cast("string").alias("person_id"),
        F.coalesce("kg_co2e", F.lit(0).cast("decimal(18,6)")).cast("string").alias("kg"),
    )
    versions = versions.withColumn("near", F.floor(F.col("emission_id") / IDS_PER_STATE))
    changes = versions.groupBy("kind", "near").applyInPandasWithState(_differences, DIFFERENCE, VERSIONS, "update", "NoTimeout")
    staff_path, office_path = f"{out_dir}/employees", f"{out_dir}/offices"
    kinds = {"mission": MISSION, "equipment": EQUIPMENT}
    offices = clean_staff(personnel).select("person_id", "office")
    sums = [F.sum(c).cast(t).alias(c) for c, t in (("emissions", "bigint"), *((k, "decimal(38,6)") for k in kinds))]

    def publish(batch: DataFrame, batch_id: int) -> None:
        signed = F.col("kg").cast("decimal(18,6)") * F.col("sign")
        kg = [F.when(kind_is(kind), signed).otherwise(0).cast("decimal(38,6)").alias(name) for name, kind in kinds.items()]
        totals = batch.select(F.col("person_id").cast("bigint").alias("person_id"), F.col("sign").cast("bigint").alias("emissions"), *kg)
        published = _read_or_none(batch.sparkSession, staff_path)
        last = None if published is None else published.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        if last is not None:
            totals = totals.unionByName(published.where(F.col("batch") == last).drop("batch"))
        _publish_complete(staff_path)(totals.groupBy("person_id").agg(*sums), batch_id)
        current = batch.sparkSession.read.parquet(f"{staff_path}/batch={batch_id:012d}")
        current = current.join(offices, "person_id", "left").groupBy("office").agg(*sums).where("emissions > 0")
        _publish_complete(office_path)(current.select("office", "emissions", *[tonnes(F.col(k)).alias(f"{k}_t") for k in kinds]), batch_id)

    _run(changes.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/_checkpoint")
    schema = StructType.fromDDL("office string, emissions bigint, mission_t double, equipment_t double")
    return read_latest_publication(spark, office_path, schema)


TRIP_COLUMNS = ("mission_type", "destination", "transport", "distance_km")
COMPLETED = (
    "emission_id bigint, person_id bigint, date_id bigint, kg_co2e decimal(18,6), recorded_at timestamp, "
    "mission_type string, destination string, transport string, distance_km double"
)


def _near(stored: DataFrame, key: str, new: DataFrame, new_key: str) -> DataFrame:
    """The stored rows within the range of the new keys; files outside it aren't read."""
    low, high = new.agg(F.min(new_key), F.max(new_key)).first()
    return stored.where(F.col(key).between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint")))


def stream_late_trips(
    spark: SparkSession, facts: str, missions: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trip emissions with their trip's details, appended to `<out_dir>/completed` as soon as both have arrived.

    Either side waits for the other however long it takes, so both are stored as they
    arrive. A batch joins its emissions with all trips so far, and its trips with the
    emissions of earlier batches. A batch that runs again rewrites its own folders.
    `waiting_trips` lists the emissions whose trip hasn't arrived.
    """
    emissions = fact_stream(spark, facts, max_files_per_trigger).where(kind_is(MISSION))
    reader = spark.readStream.schema(raw_schema("mission"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    details = reader.parquet(missions).select("mission_id", *TRIP_COLUMNS)
    both = emissions.withColumn("is_trip", F.lit(False)).unionByName(details.withColumn("is_trip", F.lit(True)), allowMissingColumns=True)
    path = f"{out_dir}/completed"

    def complete(batch: DataFrame, batch_id: int) -> None:
        _publish_complete(f"{out_dir}/trips")(batch.where("is_trip").select(*details.columns), batch_id)
        _publish_complete(f"{out_dir}/emissions")(batch.where("not is_trip").select(*FACT_COLUMNS), batch_id)
        arrived, trips = (batch.sparkSession.read.parquet(f"{out_dir}/{side}").where(F.col("batch") <= batch_id) for side in ("emissions", "trips"))
        is_new = F.col("batch") == batch_id
        new_arrived, new_trips = arrived.where(is_new), trips.where(is_new)
        pairs = [(new_arrived, _near(trips, "mission_id", new_arrived, "emission_id") if batch_id else new_trips)]
        if batch_id:
            pairs.append((_near(arrived.where(~is_new), "emission_id", new_trips, "mission_id"), new_trips))
        done = [a.drop("batch").join(t.drop("batch"), F.col("emission_id") == F.col("mission_id")) for a, t in pairs]
        columns = ("emission_id", "person_id", "date_id", parse_kg("amount_kg").alias("kg_co2e"), "recorded_at", *TRIP_COLUMNS)
        _publish_complete(path)(reduce(DataFrame.unionByName, done).select(*columns), batch_id)

    _run(both.writeStream.foreachBatch(complete), f"{out_dir}/_checkpoint")
    stored = _read_or_none(spark, path)
    return spark.createDataFrame([], COMPLETED) if stored is None else stored.drop("batch")


def waiting_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw trip emissions that `stream_late_trips` has read but whose trip row hasn't arrived."""
    emissions, trips = (_read_or_none(spark, f"{out_dir}/{side}") for side in ("emissions", "trips"))
    if emissions is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return emissions.select(*FACT_COLUMNS).join(trips.select(F.col("mission_id").alias("emission_id")), "emission_id", "left_anti").select(*FACT_COLUMNS)
