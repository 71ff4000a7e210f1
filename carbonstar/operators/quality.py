"""Validation, deduplication and versioning of emission facts.

Existence checks join the facts to the *distinct* keys of each dimension, so
a repeated dimension row never multiplies a fact here (unlike in the
reports, where every matching row counts on purpose).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.functions.measures import is_number
from carbonstar.operators.skew import join_split
from carbonstar.sources.star import RAW_COLUMNS, RawStar
from carbonstar.vocab import EQUIPMENT, KINDS, MISSION

FACT_COLUMNS = list(RAW_COLUMNS["emission_fact"])
FACT_KEY = ["kind", "emission_id"]

# Validation rules, in the order they are checked; a row's reason is the
# first one it breaks.
RULES = ("bad_kind", "bad_measure", "no_person", "no_date", "no_subject")


def subject_keys(raw: RawStar) -> DataFrame:
    """Distinct (kind, emission_id) pairs that have a trip or equipment row."""
    trips = raw.mission.select(F.lit(MISSION).alias("kind"), F.col("mission_id").alias("emission_id"))
    items = raw.materiel.select(
        F.lit(EQUIPMENT).alias("kind"), F.col("equipment_id").alias("emission_id")
    )
    return trips.unionByName(items).distinct().withColumn("_has_subject", F.lit(True))


def with_existence(facts: DataFrame, raw: RawStar) -> DataFrame:
    """Adds _has_person, _has_date and _has_subject (never null) to facts.

    A few employees may hold most facts, so those are looked up in several tasks.
    """
    people = raw.personnel.select("person_id").distinct().withColumn("_has_person", F.lit(True))
    days = raw.calendar.select("date_id").distinct().withColumn("_has_date", F.lit(True))
    out = (
        join_split(facts, people, "person_id", "emission_id", facts.count(), rows=100_000, how="left")
        .join(days, "date_id", "left")
        .join(subject_keys(raw), ["kind", "emission_id"], "left")
    )
    return out.select(
        *facts.columns,
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("_has_person", "_has_date", "_has_subject")],
    )


def first_broken_rule() -> Column:
    """The first rule a checked fact breaks, or null when it breaks none."""
    return (
        F.when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind"))
        .when(~is_number("amount_kg"), F.lit("bad_measure"))
        .when(~F.col("_has_person"), F.lit("no_person"))
        .when(~F.col("_has_date"), F.lit("no_date"))
        .when(~F.col("_has_subject"), F.lit("no_subject"))
    )


def classify_facts(raw: RawStar, facts: DataFrame | None = None) -> DataFrame:
    """Raw fact columns plus `reason` (null for accepted rows)."""
    facts = raw.emission_fact if facts is None else facts
    checked = with_existence(facts, raw)
    return checked.select(*FACT_COLUMNS, first_broken_rule().alias("reason"))


def distinct_rows(facts: DataFrame) -> DataFrame:
    """Each distinct row once; a null equals a null."""
    return facts.dropDuplicates()


def latest_versions(facts: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest recorded_at.

    An aggregate (max_by over the whole row), so versions are combined before
    the shuffle.
    """
    key = key or FACT_KEY
    cols = [c for c in facts.columns if c not in key]
    latest = facts.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.col("recorded_at")).alias("_row")
    )
    return latest.select(*key, "_row.*").select(*facts.columns)
