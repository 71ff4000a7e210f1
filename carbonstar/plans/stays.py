"""Hotel bills beside the inventory: mistyped cities, and trips for which no emission was recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.text import canonical_key
from carbonstar.operators.joins import trip_facts
from carbonstar.operators.places import one_edit_apart, trip_places
from carbonstar.operators.skew import join_counted
from carbonstar.sources.star import Star, table_path

HOTEL_STAY = "person_id bigint, date_id bigint, city string, nights bigint"


def read_hotel_stays(spark: SparkSession, root: str) -> DataFrame:
    """The travel agency's bills under `root`, one row per stay."""
    return spark.read.schema(HOTEL_STAY).parquet(table_path(root, "hotel_stay"))


def destination_typos(star: Star, stays: DataFrame) -> DataFrame:
    """Billed cities that no trip goes to, with the known destination each one probably means.

    `candidates` counts the known destinations one edit away; `suggestion` is the
    one with the most trips, the first in code point order among equals.
    """
    known = trip_places(star.mission).where("place is not null").groupBy("place").agg(F.count("*").alias("trips"))
    cities = stays.where("city is not null").groupBy("city").agg(F.count("*").alias("stays"))
    typed = cities.groupBy(canonical_key("city").alias("typed")).agg(F.sum("stays").alias("stays"))
    typed = typed.join(known.withColumnRenamed("place", "typed"), "typed", "left_anti")
    near = one_edit_apart(typed.select("typed"), "typed", known, "place").groupBy("typed").agg(
        F.count("*").alias("candidates"), F.min(F.struct(-F.col("trips"), "place"))["place"].alias("suggestion")
    )
    return typed.join(near, "typed", "left").select("typed", "stays", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "suggestion")


def _with_place(star: Star, stays: DataFrame) -> DataFrame:
    """Stays with the destination that their city means; each spelling is looked up once."""
    named = stays.where("city is not null")
    meant = destination_typos(star, stays).where("suggestion is not null").select(F.col("typed").alias("key"), "suggestion")
    spellings = named.groupBy("city").count().withColumn("key", canonical_key("city")).join(meant, "key", "left")
    places = spellings.select("city", "count", F.coalesce("suggestion", "key").alias("place"))
    found = join_counted(named, places, "city", "count", stays.count()).drop("count")
    return found.unionByName(stays.where("city is null").withColumn("place", F.lit(None).cast("string")))


def unrecorded_trips(star: Star, stays: DataFrame, days: int = 2) -> DataFrame:
    """Hotel stays without a trip emission of the same person, at most `days` days apart, to the same place.

    A trip without a known destination fits every place, and a stay without a city
    every trip. Trips are spread over the days around them, so both lookups are
    equi-joins; the second one meets a single row per person and day.
    """
    dates = star.calendar.where("emission_date is not null").select("date_id", "emission_date")
    billed = _with_place(star, stays).join(dates, "date_id").groupBy("person_id", F.col("emission_date").alias("stay_date"), "place")
    billed = billed.agg(F.max("nights").alias("nights"))
    trips = trip_facts(star).where("person_id is not null").join(dates, "date_id").select("person_id", "emission_date", "emission_id").distinct()
    went = trips.join(trip_places(star.mission).withColumnRenamed("mission_id", "emission_id"), "emission_id", "left")
    went = went.select("person_id", "emission_date", "place").distinct()
    around = F.explode(F.sequence(F.date_sub("emission_date", days), F.date_add("emission_date", days)))
    covered = went.select("person_id", around.alias("stay_date"), "place")
    per_day = covered.groupBy(F.col("person_id").alias("_who"), F.col("stay_date").alias("_day")).agg(F.bool_or(F.col("place").isNull()).alias("_anywhere"))
    fits = (F.col("person_id") == F.col("_who")) & (F.col("stay_date") == F.col("_day")) & (F.col("place").isNull() | F.col("_anywhere"))
    missing = billed.join(covered, ["person_id", "stay_date", "place"], "left_anti").join(per_day, fits, "left_anti")
    return missing.select("person_id", "stay_date", "place", "nights")
