"""Travel reports: destinations, travellers, trip gaps and journeys, trip-cost
distributions, transport intensity and co-travel groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import sum_tonnes, sum_tonnes_or_zero, tonnes
from carbonstar.functions.text import canonical_key
from carbonstar.operators.components import connected_components
from carbonstar.operators.skew import join_counted
from carbonstar.operators.joins import trip_facts, with_day, with_trip
from carbonstar.operators.ordered import exact_percentiles, ordered_positions
from carbonstar.operators.ranking import asc, desc, first_k_within
from carbonstar.operators.selection import listed_staff
from carbonstar.sources.star import Star
from carbonstar.vocab import MISSION_TYPES


def trips_with_mission(star: Star, columns: tuple[str, ...] = ("destination",)) -> DataFrame:
    """Trip facts joined to every matching mission row."""
    return with_trip(trip_facts(star), star.mission.select("mission_id", *columns))


def destination_emissions(star: Star) -> DataFrame:
    """Trips and tonnes per stored destination (null is a destination)."""
    return trips_with_mission(star).groupBy("destination").agg(
        F.count(F.lit(1)).alias("trips"), sum_tonnes().alias("total_t")
    )


def destination_type_matrix(star: Star) -> DataFrame:
    """Trip counts per destination, one column per listed trip category and
    'other' for every other stored value (variants and null)."""
    rows = trips_with_mission(star, ("destination", "mission_type"))
    t = F.col("mission_type")
    cols = [
        F.count(F.when(t == F.lit(name), F.lit(1))).alias(name.lower().replace(" ", "_"))
        for name in MISSION_TYPES
    ]
    other = F.count(F.when(~F.coalesce(t.isin(*MISSION_TYPES), F.lit(False)), F.lit(1))).alias("other")
    return rows.groupBy("destination").agg(*cols, other, F.count(F.lit(1)).alias("total"))


def destination_canonical_counts(star: Star) -> DataFrame:
    """Trips and tonnes per destination after merging spellings that differ
    only in case, surrounding spaces or Unicode form.

    Facts are first aggregated per raw spelling; the key is computed on those
    few rows and the groups merged again, so the normalising function never
    sees individual facts.
    """
    per_spelling = trips_with_mission(star).groupBy("destination").agg(
        F.count(F.lit(1)).alias("n"), F.sum("kg_co2e").alias("kg")
    )
    keyed = per_spelling.withColumn("destination_key", canonical_key("destination"))
    return keyed.groupBy("destination_key").agg(
        F.sum("n").cast("long").alias("trips"),
        tonnes(F.sum("kg")).alias("total_t"),
        F.count("destination").alias("spellings"),
    )


def destination_pareto(star: Star, p: float = 0.8) -> DataFrame:
    """The fewest destinations, by descending tonnes, that together reach a
    share p of trip emissions (destinations with a null total left out).

    Running sums are exact decimal kg from a distributed ordered scan (not a
    window over all destinations), so the last share is exactly 1. Rows are
    kept up to and including the first whose running share reaches p.
    """
    totals = (
        trips_with_mission(star)
        .groupBy("destination")
        .agg(F.sum("kg_co2e").alias("kg"))
        .where(F.col("kg").isNotNull())
        .withColumn("_g", F.lit(0))
    )
    ranked = ordered_positions(totals, ["_g"], [desc("kg"), asc("destination")], value="kg")
    shares = ranked.withColumn(
        "cum_share", F.try_divide(F.col("running").cast("double"), F.col("group_total").cast("double"))
    )
    cutoff = shares.groupBy("_g").agg(
        F.coalesce(
            F.min(F.when(F.col("cum_share") >= F.lit(p), F.col("position"))), F.max("position")
        ).alias("_last")
    )
    kept = shares.join(cutoff, "_g").where(F.col("position") <= F.col("_last"))
    return kept.select(
        F.col("position").cast("int"), "destination", tonnes(F.col("kg")).alias("total_t"), "cum_share"
    ).orderBy("position")


def top_travellers(star: Star, k: int = 10) -> DataFrame:
    """Per listed office, the k employees whose trips emitted the most tonnes.

    Trips are summed per employee before the join; the per-office ranking
    keeps k rows per office and task before its shuffle.
    """
    per_person = (
        trip_facts(star)
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("kg_co2e").alias("kg"))
    )
    staff = listed_staff(star.personnel).select("office", "person_id")
    per_office = staff.join(per_person, "person_id").groupBy("office", "person_id").agg(
        F.sum("n").cast("long").alias("trips"), sum_tonnes("kg").alias("total_t")
    )
    ranked = first_k_within(per_office, ["office"], [desc("total_t"), F.col("person_id").asc()], k)
    return ranked.select("office", F.col("rank").cast("int"), "person_id", "trips", "total_t")


def travel_days(star: Star) -> DataFrame:
    """Per employee and travel day: fact rows and exact kg (a bounded number of
    rows per employee: one per calendar day)."""
    facts = trip_facts(star).where(F.col("person_id").isNotNull())
    days = star.calendar.select("date_id", "emission_date")
    return (
        facts.join(days, "date_id")
        .groupBy("person_id", F.col("emission_date").alias("travel_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("kg_co2e").alias("kg"))
    )


def trip_gaps(star: Star) -> DataFrame:
    """Per employee and travel day: trips that day and days since the
    employee's previous travel day."""
    w = Window.partitionBy("person_id").orderBy("travel_date")
    return travel_days(star).select(
        "person_id",
        "travel_date",
        "trips",
        F.datediff("travel_date", F.lag("travel_date").over(w)).alias("days_since_prev"),
    )


def journey_sessions(star: Star, max_gap_days: int = 3) -> DataFrame:
    """Journeys: an employee's travel days no more than max_gap_days apart."""
    w = Window.partitionBy("person_id").orderBy("travel_date")
    days = travel_days(star)
    gap = F.datediff("travel_date", F.lag("travel_date").over(w))
    starts = days.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    numbered = starts.withColumn("_j", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("person_id", "_j").agg(
        F.min("travel_date").alias("start_date"),
        F.max("travel_date").alias("end_date"),
        F.sum("trips").cast("long").alias("trips"),
        sum_tonnes_or_zero("kg").alias("total_t"),
    ).drop("_j")


def first_last_trip(star: Star) -> DataFrame:
    """Per employee: first and last travel date, trips and distinct travel days."""
    return travel_days(star).groupBy("person_id").agg(
        F.min("travel_date").alias("first_trip"),
        F.max("travel_date").alias("last_trip"),
        F.sum("trips").cast("long").alias("trips"),
        F.count(F.lit(1)).alias("travel_days"),
    )


def traveller_frequency(star: Star) -> DataFrame:
    """How many employees made each number of trips (dated or not)."""
    per_person = (
        trip_facts(star)
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return per_person.groupBy("trips").agg(F.count(F.lit(1)).alias("persons"))


def mission_type_percentiles(star: Star) -> DataFrame:
    """Exact median and 90th percentile of kg per trip for each stored trip
    category: the value at position ceil(q * n) of the sorted non-null values."""
    rows = trips_with_mission(star, ("mission_type",)).select(
        "mission_type", F.col("kg_co2e").cast("double").alias("kg")
    )
    return exact_percentiles(rows, ["mission_type"], "kg", {"p50_kg": 0.5, "p90_kg": 0.9})


def approx_mission_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of kg per trip per category, from a
    bounded-memory quantile summary (rank error about n / accuracy)."""
    rows = trips_with_mission(star, ("mission_type",))
    kg = F.col("kg_co2e").cast("double")
    return rows.groupBy("mission_type").agg(
        F.count(kg).alias("n"),
        F.percentile_approx(kg, [0.5, 0.9], accuracy).alias("_q"),
    ).select("mission_type", "n", F.col("_q")[0].alias("p50_kg"), F.col("_q")[1].alias("p90_kg"))


def transport_intensity(star: Star) -> DataFrame:
    """kg per km for each stored means of transport, over trips with a
    measure and a positive distance."""
    rows = trips_with_mission(star, ("transport", "distance_km")).where(
        F.col("kg_co2e").isNotNull() & (F.col("distance_km") > 0)
    )
    agg = rows.groupBy("transport").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").alias("km"),
        F.sum("kg_co2e").alias("_kg"),
    )
    return agg.select(
        "transport", "trips", "km", tonnes(F.col("_kg")).alias("total_t"), F.try_divide(F.col("_kg").cast("double"), "km").alias("kg_per_km")
    )


def cotravel_groups(star: Star) -> DataFrame:
    """Employees linked, directly or through others, by trips to the same
    destination (compared by its canonical key) on the same day."""
    rows = trips_with_mission(star).where(
        F.col("person_id").isNotNull() & F.col("date_id").isNotNull()
    )
    per_spelling = rows.select("person_id", "date_id", "destination").distinct()
    spellings = per_spelling.select("destination").distinct().withColumn("dest_key", canonical_key("destination"))
    keyed = per_spelling.join(spellings, "destination").where(F.col("dest_key").isNotNull())
    edges = keyed.select("person_id", F.struct("date_id", "dest_key").alias("event"))
    comps = connected_components(edges, "person_id", "event")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return join_counted(comps, sizes, "component", "group_size", comps.count()).select(
        "person_id", F.col("component").alias("group_id"), "group_size"
    )


def transport_shift_savings(star: Star, max_km: float = 800.0) -> DataFrame:
    """What-if: tonnes saved per office if plane trips up to `max_km` had been
    taken by train.

    Trip facts join every matching mission and personnel row (office as
    stored). Shiftable trips: transport exactly 'PLANE', a measure, and a
    distance above 0 and at most `max_km`. The train rate is the company's
    kg per km over the same joined trips with transport exactly 'TRAIN', a
    measure and a positive distance. Per office with a shiftable trip:
    current_t, their tonnes; shifted_t, their kilometres at the train rate;
    saved_t, the difference. The company rate is a window over the aggregated office rows.
    """
    rows = trips_with_mission(star, ("transport", "distance_km")).where(
        F.col("kg_co2e").isNotNull() & (F.col("distance_km") > 0)
    )
    people = star.personnel.select("person_id", "office")
    rows = rows.join(people, "person_id")
    km = F.col("distance_km")
    plane = (F.col("transport") == F.lit("PLANE")) & (F.col("distance_km") <= F.lit(float(max_km)))
    train = F.col("transport") == F.lit("TRAIN")
    per_office = rows.groupBy("office").agg(
        F.count(F.when(plane, F.lit(1))).alias("shiftable_trips"),
        F.sum(F.when(plane, F.col("kg_co2e"))).alias("_plane_kg"),
        F.sum(F.when(plane, km)).alias("_plane_km"),
        F.sum(F.when(train, F.col("kg_co2e"))).alias("_train_kg"),
        F.sum(F.when(train, km)).alias("_train_km"),
    )
    company = Window.partitionBy()
    rate = F.try_divide(F.sum("_train_kg").over(company).cast("double"), F.sum("_train_km").over(company))
    out = per_office.withColumn("_rate", rate).where(F.col("shiftable_trips") > 0)
    current = tonnes(F.col("_plane_kg"))
    shifted = F.col("_rate") * F.col("_plane_km") / F.lit(1000.0)
    return out.select(
        "office",
        "shiftable_trips",
        current.alias("current_t"),
        shifted.alias("shifted_t"),
        (current - shifted).alias("saved_t"),
    )


def emission_change_factors(star: Star) -> DataFrame:
    """Per listed office and year, what changed its trip emissions since the year before.

    Trips have a measure and a finite, positive distance; every matching mission,
    personnel and calendar row counts. The change is split in steps: other trips as
    they were (trips_t), then their length (distance_t), the share of each means of
    transport in the kilometres (transport_t), and its emissions per km
    (intensity_t). The steps add up to change_t. A means of transport that one of
    the years lacks has the other year's emissions per km there. Years without a
    year before them have no row.
    """
    km = F.col("distance_km")
    rows = trips_with_mission(star, ("transport", "distance_km")).where(F.col("kg_co2e").isNotNull() & (km > 0) & (km < float("inf")))
    rows = with_day(rows.join(listed_staff(star.personnel).select("person_id", "office"), "person_id"), star.calendar)
    used = rows.groupBy("office", "year", "transport").agg(F.count("*").alias("n"), F.sum("distance_km").alias("km"), F.sum("kg_co2e").cast("double").alias("kg"))

    # From here on there is one row per office, year and means of transport.
    names = ("n", "km", "kg")
    now = used.select("office", "year", "transport", *names, *[F.lit(None).cast("double").alias(f"{c}0") for c in names])
    before = used.select("office", (F.col("year") + 1).alias("year"), "transport", *[F.lit(None).cast("double").alias(c) for c in names], *[F.col(c).alias(f"{c}0") for c in names])
    pairs = now.unionByName(before).groupBy("office", "year", "transport").agg(*[F.max(c).alias(c) for c in (*names, *[f"{c}0" for c in names])])
    whole = Window.partitionBy("office", "year")
    totals = {f"all_{c}": F.sum(c).over(whole) for c in ("n", "km", "n0", "km0")}
    pairs = pairs.withColumns(totals).where("all_n > 0 and all_n0 > 0")
    share, share0 = (F.coalesce(F.col(f"km{y}") / F.col(f"all_km{y}"), F.lit(0.0)) for y in ("", "0"))
    rate, rate0 = F.col("kg") / F.col("km"), F.col("kg0") / F.col("km0")
    rate, rate0 = F.coalesce(rate, rate0), F.coalesce(rate0, rate)
    parts = pairs.groupBy("office", "year").agg(
        *[F.first(c).alias(c) for c in totals], F.coalesce(F.sum("kg"), F.lit(0.0)).alias("kg"), F.coalesce(F.sum("kg0"), F.lit(0.0)).alias("kg0"),
        F.sum(share0 * rate0).alias("usual"), F.sum((share - share0) * rate0).alias("shifted"), F.sum(share * (rate - rate0)).alias("changed"),
    )
    length, length0 = F.col("all_km") / F.col("all_n"), F.col("all_km0") / F.col("all_n0")
    steps = {
        "change_t": F.col("kg") - F.col("kg0"),
        "trips_t": (F.col("all_n") - F.col("all_n0")) * length0 * F.col("usual"),
        "distance_t": F.col("all_n") * (length - length0) * F.col("usual"),
        "transport_t": F.col("all_km") * F.col("shifted"),
        "intensity_t": F.col("all_km") * F.col("changed"),
    }
    return parts.select("office", "year", *[(kg / 1000).alias(name) for name, kg in steps.items()])
