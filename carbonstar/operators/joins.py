"""Star joins shared by the reports.

No join carries a broadcast hint. The calendar is a fixed 2,557-day table
and personnel is small today, but mission and materiel grow with the facts;
Spark broadcasts a side only when its size statistics are under
`spark.sql.autoBroadcastJoinThreshold` (checked again at run time by
adaptive execution) and otherwise shuffles both sides. Reports that only
need per-employee totals aggregate the facts per employee before joining:
the aggregate is partitioned by person_id, so the join adds no shuffle, and
the account that holds a tenth of all facts collapses to one row map-side.
Adaptive execution splits the other joins where both sides are plain shuffles;
a join with an aggregate on its key is not among those (see `skew`).

Every join is an inner or left equi-join on one key: a repeated dimension
row multiplies the facts it matches, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonstar.functions.measures import month_label, year_of
from carbonstar.operators.selection import kind_is, kind_known
from carbonstar.sources.star import Star
from carbonstar.vocab import EQUIPMENT, MISSION


def trip_facts(star: Star) -> DataFrame:
    return star.fact.where(kind_is(MISSION))


def purchase_facts(star: Star) -> DataFrame:
    return star.fact.where(kind_is(EQUIPMENT))


def known_facts(star: Star) -> DataFrame:
    return star.fact.where(kind_known())


def with_trip(facts: DataFrame, mission: DataFrame, how: str = "inner") -> DataFrame:
    """Attach trip attributes (emission_id = mission_id)."""
    return facts.join(mission.withColumnRenamed("mission_id", "emission_id"), "emission_id", how)


def with_equipment(facts: DataFrame, materiel: DataFrame, how: str = "inner") -> DataFrame:
    """Attach equipment attributes (emission_id = equipment_id)."""
    return facts.join(materiel.withColumnRenamed("equipment_id", "emission_id"), "emission_id", how)


def with_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach emission_date, month and year (inner: undated facts drop out)."""
    days = calendar.select(
        "date_id",
        "emission_date",
        month_label("emission_date").alias("month"),
        year_of("emission_date").alias("year"),
    )
    return facts.join(days, "date_id")


def per_person_by_kind(facts: DataFrame) -> DataFrame:
    """Per employee: kg of trips and of purchases, and their row counts."""
    m = kind_is(MISSION)
    e = kind_is(EQUIPMENT)
    return facts.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.sum(F.when(m, F.col("kg_co2e"))).alias("mission_kg"),
        F.sum(F.when(e, F.col("kg_co2e"))).alias("equipment_kg"),
        F.count(F.when(m, F.lit(1))).alias("mission_rows"),
        F.count(F.when(e, F.lit(1))).alias("equipment_rows"),
    )
