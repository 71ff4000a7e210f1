"""Trip statistics that can be published without describing an individual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import sum_tonnes_or_zero
from carbonstar.operators.joins import trip_facts
from carbonstar.operators.places import trip_places
from carbonstar.operators.quality import latest_versions
from carbonstar.operators.ranking import first_k_within
from carbonstar.plans.inventory import clean_staff
from carbonstar.sources.star import Star
from carbonstar.sources.workspace import shared_dir

# From the finest groups (level 3) to all trips together (level 0).
LEVELS = {3: ("office", "job", "destination"), 2: ("office", "job"), 1: ("office",), 0: ()}


def publishable_trip_statistics(star: Star, travellers: int = 5) -> DataFrame:
    """Trips and tonnes by office, job and destination, each row with at least `travellers` people.

    The trips of smaller groups pass on to coarser groups, and what is still too
    small when all are together is withheld. Every trip counts once, in its current
    version. Its destination is null when its rows name none or several.

    At each level a person has one row per group, so counting rows counts people. Of
    each group at most `travellers` rows are shuffled to see which groups are too small.
    """
    shared_dir(star.spark)
    place = trip_places(star.mission).groupBy(F.col("mission_id").alias("emission_id")).agg(F.min("place").alias("a"), F.max("place").alias("b"))
    trips = latest_versions(trip_facts(star)).where("person_id is not null").join(place, "emission_id", "left")
    rest = trips.groupBy("person_id", F.when(F.col("a") == F.col("b"), F.col("a")).alias("destination")).agg(F.count("*").alias("trips"), F.sum("kg_co2e").alias("kg"))
    rest = rest.join(clean_staff(star.raw.personnel).select("person_id", "office", "job"), "person_id", "left")
    published = None
    for level, by in LEVELS.items():
        rest = rest.groupBy("person_id", *by).agg(F.sum("trips").alias("trips"), F.sum("kg").alias("kg")).checkpoint()
        groups = rest.groupBy(*by).agg(F.count("*").alias("travellers"), F.sum("trips").alias("trips"), sum_tonnes_or_zero("kg").alias("total_t"))
        named = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in LEVELS[3]]
        rows = groups.where(F.col("travellers") >= travellers).select(F.lit(level).alias("level"), *named, "travellers", "trips", "total_t")
        published = rows if published is None else published.unionByName(rows)
        if by:
            few = first_k_within(rest, list(by), [F.col("person_id").asc()], travellers)
            rest = few.withColumn("_people", F.count("*").over(Window.partitionBy(*by))).where(F.col("_people") < travellers).drop("_people", "rank")
    return published
