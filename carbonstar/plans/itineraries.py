"""Sequences of destinations that many journeys have in common."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.operators.joins import trip_facts
from carbonstar.operators.places import trip_places
from carbonstar.operators.skew import join_counted
from carbonstar.sources.star import Star
from carbonstar.sources.workspace import shared_dir

JOURNEY = ["person_id", "journey"]


def _journey_days(trips: DataFrame, max_gap_days: int) -> DataFrame:
    """The travel days of journeys of two days or more; `journey` is the journey's first day."""
    w = Window.partitionBy("person_id").orderBy("day")
    days = trips.select("person_id", "day").distinct()
    days = days.withColumn("_before", F.datediff("day", F.lag("day").over(w))).withColumn("_after", F.datediff(F.lead("day").over(w), "day"))
    is_first = F.col("_before").isNull() | (F.col("_before") > max_gap_days)
    days = days.withColumn("journey", F.max(F.when(is_first, F.col("day"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return days.where(~is_first | (F.col("_after") <= max_gap_days)).select(*JOURNEY, "day")


def frequent_itineraries(star: Star, journeys: int = 5, share: float = 0.0001, max_gap_days: int = 3) -> DataFrame:
    """Itineraries of two destinations or more that at least `journeys` journeys, and this share of them, contain.

    A journey contains an itinerary when it reaches the destinations in that order
    on later days each time; other places may lie between. Neighbours differ.

    Itineraries grow by one destination at a time, and only frequent ones grow, for
    a longer one is never more frequent than its beginning. A journey keeps one row for each
    itinerary, with the earliest day on which it can be complete.
    """
    shared_dir(star.spark)
    days = star.calendar.where("emission_date is not null").select("date_id", F.col("emission_date").alias("day"))
    trips = trip_facts(star).where("person_id is not null").join(days, "date_id").select("person_id", "day", F.col("emission_id").alias("mission_id")).distinct()
    travelled = _journey_days(trips, max_gap_days).checkpoint()
    total = travelled.where("day = journey").count()
    places = trip_places(star.mission).where("place is not null")
    visits = trips.join(travelled, ["person_id", "day"]).join(places, "mission_id").select(*JOURNEY, "day", "place").distinct().checkpoint()
    is_frequent = F.col("journeys") >= max(journeys, math.ceil(Decimal(str(share)) * total))

    held = visits.groupBy(*JOURNEY, F.array("place").alias("itinerary")).agg(F.min("day").alias("reached"))
    found = None
    while True:
        later = held.join(visits, JOURNEY).where((F.col("day") > F.col("reached")) & (F.col("place") != F.element_at("itinerary", -1)))
        longer = later.groupBy(*JOURNEY, F.concat("itinerary", F.array("place")).alias("itinerary")).agg(F.min("day").alias("reached")).checkpoint()
        counted = longer.groupBy("itinerary").agg(F.count("*").alias("journeys"), F.count_distinct("person_id").alias("travellers"))
        frequent = counted.where(is_frequent).checkpoint()
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        held = join_counted(longer, frequent, "itinerary", "journeys", longer.count()).drop("journeys", "travellers")
