"""Ad-hoc questions: impact of an equipment type or trip types for chosen jobs,
offices and period, the top trip categories, traveller age and office
rankings.

Choices are resolved while the plan is built: offices are upper-cased,
values outside the vocabularies are dropped, and a list left empty (or with
nothing known) selects its whole vocabulary. Periods include both ends and a
reversed period selects nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import age_in_years, round_half_away, sum_tonnes, sum_tonnes_or_zero, tonnes
from carbonstar.operators.joins import (
    known_facts,
    per_person_by_kind,
    purchase_facts,
    trip_facts,
    with_day,
    with_equipment,
    with_trip,
)
from carbonstar.operators.ranking import asc, desc, optional_limit
from carbonstar.operators.selection import (
    as_date,
    chosen_staff,
    dated_between,
    kind_is,
    month_of,
    resolve_mission_types,
)
from carbonstar.sources.star import Star
from carbonstar.vocab import EQUIPMENT, MISSION

DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)


def _chosen_rows(star, facts, subjects, key, jobs, offices, start, end) -> DataFrame:
    """Facts in the period joined to their subject rows, summed per (employee,
    subject column) and then joined to the chosen personnel rows.

    The calendar filter comes first (a small table), then the subject join on
    emission_id (no hot key), then an aggregation per employee, so an employee
    with a huge share of the facts reaches the personnel join as a few rows.
    Every matching row of every table still counts.
    """
    days = dated_between(star.calendar, start, end).select("date_id")
    rows = facts.join(days, "date_id").where(F.col("person_id").isNotNull())
    per_person = subjects(rows).groupBy("person_id", key).agg(F.sum("kg_co2e").alias("kg"))
    staff = chosen_staff(star.personnel, offices, jobs).select("person_id")
    return per_person.join(staff, "person_id")


def _chosen_purchases(star, items, jobs, offices, start, end) -> DataFrame:
    return _chosen_rows(
        star, purchase_facts(star), lambda f: with_equipment(f, items), "equipment_type", jobs, offices, start, end
    )


def equipment_impact(
    star: Star,
    equipment_type: str = "PC fixe sans ecran",
    jobs: Sequence[str] = ("Data Engineer",),
    offices: Sequence[str] = ("PARIS", "NEWYORK"),
    start: str | dt.date = dt.date(2024, 5, 1),
    end: str | dt.date = dt.date(2024, 9, 30),
) -> DataFrame:
    """One row: tonnes of one equipment type (matched exactly) bought by the
    chosen jobs and offices in the period; 0.0 when nothing matches."""
    items = star.materiel.where(F.col("equipment_type") == F.lit(equipment_type)).select(
        "equipment_id", "equipment_type"
    )
    rows = _chosen_purchases(star, items, jobs, offices, start, end)
    return rows.agg(sum_tonnes_or_zero("kg").alias("impact_t"))


def equipment_impact_by_type(
    star: Star,
    jobs: Sequence[str] = ("Data Engineer",),
    offices: Sequence[str] = ("PARIS", "NEWYORK"),
    start: str | dt.date = dt.date(2024, 5, 1),
    end: str | dt.date = dt.date(2024, 9, 30),
) -> DataFrame:
    """equipment_impact for every stored equipment type at once, in one pass."""
    items = star.materiel.select("equipment_id", "equipment_type")
    rows = _chosen_purchases(star, items, jobs, offices, start, end)
    return rows.groupBy("equipment_type").agg(sum_tonnes_or_zero("kg").alias("impact_t"))


def _chosen_trips(star, jobs, offices, start, end, types=None) -> DataFrame:
    trips = star.mission.select("mission_id", "mission_type")
    if types is not None:
        trips = trips.where(F.col("mission_type").isin(*resolve_mission_types(types)))
    return _chosen_rows(
        star, trip_facts(star), lambda f: with_trip(f, trips), "mission_type", jobs, offices, start, end
    )


def mission_impact(
    star: Star,
    mission_types: Sequence[str] = ("Vocational Training",),
    jobs: Sequence[str] = ("Business Executive",),
    offices: Sequence[str] = ("LOSANGELES",),
    start: str | dt.date = dt.date(2024, 7, 1),
    end: str | dt.date = dt.date(2024, 7, 31),
) -> DataFrame:
    """One row: tonnes of the chosen (listed) trip types for the chosen jobs,
    offices and period; 0.0 when nothing matches."""
    rows = _chosen_trips(star, jobs, offices, start, end, types=mission_types)
    return rows.agg(sum_tonnes_or_zero("kg").alias("impact_t"))


def top_mission_types(
    star: Star,
    jobs: Sequence[str] = ("Business Executive",),
    offices: Sequence[str] = ("PARIS", "LONDON", "BERLIN"),
    start: str | dt.date = dt.date(2024, 6, 1),
    end: str | dt.date = dt.date(2024, 6, 30),
    top_n: int = 3,
) -> DataFrame:
    """The top_n trip categories (as stored: off-list, variants and null
    included) by tonnes, highest first; top_n 0 gives no rows."""
    rows = _chosen_trips(star, jobs, offices, start, end)
    totals = rows.groupBy("mission_type").agg(sum_tonnes("kg").alias("total_t"))
    return totals.orderBy(desc("total_t"), asc("mission_type")).limit(max(top_n, 0))


def top_mission_types_in_month(
    star: Star,
    job: str = "Business Executive",
    offices: Sequence[str] = ("PARIS", "LONDON", "BERLIN"),
    day: str | dt.date = dt.date(2024, 6, 15),
    top_n: int = 3,
) -> DataFrame:
    """top_mission_types for one job over the calendar month containing `day`;
    top_n is between 1 and 10."""
    if not 1 <= top_n <= 10:
        raise ValueError("top_n must be between 1 and 10")
    first, last = month_of(day)
    return top_mission_types(star, [job], offices, first, last, top_n)


def mean_traveller_age(
    star: Star,
    mission_types: Sequence[str] = ("Vocational Training",),
    start: str | dt.date = dt.date(2024, 7, 1),
    end: str | dt.date = dt.date(2024, 9, 30),
) -> DataFrame:
    """One row: the mean age at travel over trips of the chosen types in the
    period, every employee included, rounded to 2 decimals (halves away from
    zero); 0.0 when no trip has an age. Each trip weighs once, so frequent
    travellers weigh more."""
    trips = star.mission.where(F.col("mission_type").isin(*resolve_mission_types(mission_types))).select(
        "mission_id"
    )
    days = dated_between(star.calendar, start, end).select("date_id", "emission_date")
    people = star.personnel.select("person_id", "birth_date")
    facts = with_trip(trip_facts(star).join(days, "date_id"), trips).join(people, "person_id")
    ages = facts.select(age_in_years("birth_date", "emission_date").alias("age"))
    stats = ages.agg(F.sum("age").alias("s"), F.count("age").alias("n"))
    return stats.select(
        F.when(F.col("n") > 0, round_half_away(F.col("s"), F.col("n"))).otherwise(F.lit(0.0)).alias("avg_age")
    )


def _kind_filter(selector: str):
    if selector == "mission":
        return kind_is(MISSION)
    if selector == "materiel":
        return kind_is(EQUIPMENT)
    return None


def office_totals(
    star: Star, start: str | dt.date, end: str | dt.date, selector: str = "all"
) -> DataFrame:
    """Tonnes per stored office (null, variants and off-list offices are
    groups) for one kind selector and period; null when all measures are null."""
    return office_kg(star, start, end, selector).select("office", tonnes(F.col("kg")).alias("total_t"))


def office_kg(
    star: Star, start: str | dt.date, end: str | dt.date, selector: str = "all"
) -> DataFrame:
    """Exact kg per stored office for one kind selector and period."""
    cond = _kind_filter(selector)
    facts = star.fact if cond is None else star.fact.where(cond)
    days = dated_between(star.calendar, start, end).select("date_id")
    per_person = facts.join(days, "date_id").groupBy("person_id").agg(F.sum("kg_co2e").alias("kg"))
    people = star.personnel.select("person_id", "office")
    joined = per_person.join(people, "person_id")
    return joined.groupBy("office").agg(F.sum("kg").alias("kg"))


def office_ranking(
    star: Star,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    selector: str = "all",
    top_n: int | None = None,
) -> DataFrame:
    """Offices by tonnes, highest first. selector 'mission' or 'materiel'
    keeps one kind; any other value keeps every kind. top_n None or 0 keeps
    all rows."""
    totals = office_totals(star, start, end, selector)
    return optional_limit(totals, [desc("total_t"), asc("office")], top_n)


def period_comparison(
    star: Star,
    a_start: str | dt.date = dt.date(2023, 1, 1),
    a_end: str | dt.date = dt.date(2023, 12, 31),
    b_start: str | dt.date = dt.date(2024, 1, 1),
    b_end: str | dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Per office: tonnes in two periods side by side and the change, in one
    fact pass (a fact in both periods counts in both)."""
    a0, a1, b0, b1 = (as_date(x) for x in (a_start, a_end, b_start, b_end))
    d = F.col("emission_date")
    in_a = d.between(F.lit(a0), F.lit(a1))
    in_b = d.between(F.lit(b0), F.lit(b1))
    days = star.calendar.where(in_a | in_b).select("date_id", in_a.alias("in_a"), in_b.alias("in_b"))
    people = star.personnel.select("person_id", "office")
    per_person = star.fact.join(days, "date_id").groupBy("person_id").agg(
        F.sum(F.when(F.col("in_a"), F.col("kg_co2e"))).alias("a_kg"),
        F.sum(F.when(F.col("in_b"), F.col("kg_co2e"))).alias("b_kg"),
        F.count(F.lit(1)).alias("n"),
    )
    per_office = per_person.join(people, "person_id").groupBy("office").agg(
        sum_tonnes("a_kg").alias("a_t"), sum_tonnes("b_kg").alias("b_t")
    )
    return per_office.withColumn(
        "delta_t", F.coalesce(F.col("b_t"), F.lit(0.0)) - F.coalesce(F.col("a_t"), F.lit(0.0))
    )


def office_share(
    star: Star, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END
) -> DataFrame:
    """Each office's share of the company's tonnes over a period.

    The company total is an exact decimal sum over the aggregated office rows
    (one row per stored office value, a window without partitions), so the
    shares do not depend on the order of additions.
    """
    totals = office_kg(star, start, end)
    company = tonnes(F.sum("kg").over(Window.partitionBy()))
    total_t = tonnes(F.col("kg"))
    return totals.select("office", total_t.alias("total_t"), F.try_divide(total_t, company).alias("share"))


def job_office_matrix(star: Star) -> DataFrame:
    """Trip and equipment tonnes per stored (office, job) pair reached by a fact."""
    per_person = per_person_by_kind(known_facts(star))
    people = star.personnel.select("person_id", "office", "job")
    return per_person.join(people, "person_id").groupBy("office", "job").agg(
        sum_tonnes_or_zero("mission_kg").alias("mission_t"),
        sum_tonnes_or_zero("equipment_kg").alias("equipment_t"),
    )


def age_band_emissions(star: Star) -> DataFrame:
    """Trips, travellers and tonnes per ten-year age band at the date of travel
    (no birth date: the null band)."""
    people = star.personnel.select("person_id", "birth_date")
    facts = with_day(trip_facts(star), star.calendar).join(people, "person_id")
    age = age_in_years("birth_date", "emission_date")
    banded = facts.withColumn("band", (F.floor(age / F.lit(10)) * F.lit(10)).cast("long"))
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("person_id").alias("travellers"),
        sum_tonnes().alias("total_t"),
    )
