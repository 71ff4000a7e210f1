"""Time series per office, kind and equipment type: monthly and yearly totals,
running and moving sums, ranks, rollups and arrival delays.

Running and moving sums add exact decimal kg, so they do not depend on the
order of additions. Windows here run over aggregated rows (one per office and month or year), so
a window partition holds at most the months of one office, a bounded number
whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import (
    MICROS_PER_DAY,
    day_start_micros,
    micros,
    sum_tonnes,
    sum_tonnes_or_zero,
    sum_tonnes_where,
    tonnes,
)
from carbonstar.operators.joins import known_facts, purchase_facts, trip_facts, with_day, with_equipment
from carbonstar.operators.quality import latest_versions
from carbonstar.operators.ranking import leaders
from carbonstar.operators.selection import kind_is, listed_staff
from carbonstar.plans.dashboard import equipment_stats
from carbonstar.sources.star import Star
from carbonstar.vocab import EQUIPMENT, MISSION


def _month_index(month: str = "month"):
    """Months since year 0 from a 'yyyy-MM' label, for month arithmetic."""
    return F.substring(F.col(month), 1, 4).cast("int") * 12 + F.substring(F.col(month), 6, 2).cast("int") - 1


def dated_by_office(facts: DataFrame, star: Star, staff: DataFrame | None = None) -> DataFrame:
    """Facts joined to every matching personnel row and to the calendar:
    columns office, kind, month, year, rows (1 per fact) and kg. The
    per-(office, month) sums combine map-side before their shuffle."""
    people = (star.personnel if staff is None else staff).select("person_id", "office")
    rows = facts.select("person_id", "date_id", "kind", F.col("kg_co2e").alias("kg"), F.lit(1).alias("rows"))
    return with_day(rows.join(people, "person_id"), star.calendar)


def office_month_emissions(star: Star) -> DataFrame:
    """Monthly trip and equipment tonnes per stored office (null allowed)."""
    rows = dated_by_office(known_facts(star), star)
    return rows.groupBy("office", "month").agg(
        sum_tonnes_where(kind_is(MISSION), "kg").alias("mission_t"),
        sum_tonnes_where(kind_is(EQUIPMENT), "kg").alias("equipment_t"),
    )


def office_month_totals(star: Star) -> DataFrame:
    """Tonnes per stored office and month over the two known kinds
    (zero-filled), with the exact kg sum `month_kg` for further sums."""
    rows = dated_by_office(known_facts(star), star)
    return rows.groupBy("office", "month").agg(
        sum_tonnes_or_zero("kg").alias("month_t"), F.sum("kg").alias("month_kg")
    )


def office_year_change(star: Star) -> DataFrame:
    """Yearly tonnes per stored office (every kind) and the change from the
    year before (null when that year has no row)."""
    rows = dated_by_office(star.fact, star)
    yearly = rows.groupBy("office", "year").agg(sum_tonnes_or_zero("kg").alias("total_t"))
    w = Window.partitionBy("office").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_t = F.when(prev_year == F.col("year") - 1, F.lag("total_t").over(w))
    out = yearly.withColumn("prev_t", prev_t)
    return out.select(
        "office",
        F.col("year").cast("int").alias("year"),
        "total_t",
        "prev_t",
        (F.col("total_t") - F.col("prev_t")).alias("change_t"),
        F.when(F.col("prev_t") != 0, (F.col("total_t") - F.col("prev_t")) / F.col("prev_t")).alias(
            "pct_change"
        ),
    )


def office_running_total(star: Star) -> DataFrame:
    """Year-to-date tonnes per stored office, month by month."""
    monthly = office_month_totals(star).withColumn("_y", F.substring("month", 1, 4))
    w = Window.partitionBy("office", "_y").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = F.coalesce(tonnes(F.sum("month_kg").over(w)), F.lit(0.0))
    return monthly.select("office", "month", "month_t", ytd.alias("ytd_t"))


def office_rolling_3m(star: Star) -> DataFrame:
    """Three-month moving average per stored office; a month without a row
    counts as zero."""
    monthly = office_month_totals(star).withColumn("_m", _month_index())
    w = Window.partitionBy("office").orderBy("_m").rangeBetween(-2, 0)
    avg = F.coalesce(tonnes(F.sum("month_kg").over(w)), F.lit(0.0)) / F.lit(3.0)
    return monthly.select("office", "month", "month_t", avg.alias("avg_3m"))


def monthly_office_rank(star: Star) -> DataFrame:
    """Dense rank of each listed office by monthly tonnes (every kind), with
    its rank in the previous calendar month."""
    rows = dated_by_office(star.fact, star, listed_staff(star.personnel))
    monthly = rows.groupBy("office", "month").agg(sum_tonnes_or_zero("kg").alias("month_t"))
    ranked = monthly.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("month_t").desc()))
    ).withColumn("_m", _month_index())
    w = Window.partitionBy("office").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("rank").over(w))
    return ranked.select(
        "office", "month", "month_t", F.col("rank").cast("int"), prev.cast("int").alias("prev_rank")
    )


def equipment_type_yearly(star: Star) -> DataFrame:
    """Purchases and tonnes per stored equipment type (null for purchases
    without an equipment row) and year."""
    dated = with_day(purchase_facts(star), star.calendar)
    items = with_equipment(dated, star.materiel.select("equipment_id", "equipment_type"), "left")
    return items.groupBy("equipment_type", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("purchases"), sum_tonnes().alias("total_t")
    )


def equipment_leaders_by_year(star: Star) -> DataFrame:
    """equipment_leaders per listed office and year of purchase."""
    stats = equipment_stats(star, by_year=True)
    return leaders(stats, ["office", "year"], "equipment_type", "n", "kg").select(
        "office",
        F.col("year").cast("int").alias("year"),
        "most_bought_type",
        F.col("purchases").cast("long"),
        "top_emitting_type",
    )


def emissions_cube(star: Star) -> DataFrame:
    """Tonnes and fact rows by (office, kind, year) with subtotals per
    (office, kind), per office and overall; `level` counts the rolled-up
    columns, telling a subtotal from a real null."""
    rows = dated_by_office(star.fact, star).withColumnRenamed("rows", "n")
    cube = rows.rollup("office", "kind", F.col("year").cast("int").alias("year")).agg(
        F.sum("n").cast("long").alias("rows"),
        sum_tonnes("kg").alias("total_t"),
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
    )
    return cube.select("office", "kind", "year", "level", "rows", "total_t")


def monthly_distinct_travellers(star: Star) -> DataFrame:
    """Trips and distinct travelling employees (known or not) per month."""
    rows = with_day(trip_facts(star), star.calendar)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("person_id").alias("travellers")
    )


def late_arrival_report(star: Star, late_after_days: int = 30) -> DataFrame:
    """Per emission month and kind: rows recorded before the emission day,
    within `late_after_days` days of it, or later. Time-zone independent:
    days start at midnight UTC."""
    rows = with_day(known_facts(star), star.calendar)
    start = day_start_micros("emission_date")
    at = micros("recorded_at")
    ahead = at < start
    late = at >= start + F.lit((late_after_days + 1) * MICROS_PER_DAY)
    return rows.groupBy("month", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ahead, F.lit(1))).alias("ahead"),
        F.count(F.when(~ahead & ~late, F.lit(1))).alias("on_time"),
        F.count(F.when(late, F.lit(1))).alias("late"),
    )


def office_intensity_monthly(star: Star) -> DataFrame:
    """Tonnes per distinct employee of each listed office and month with
    emissions, for comparing offices of different size. Employees without
    emissions count too, so an office has the same number in every month."""
    staff = listed_staff(star.personnel)
    sizes = staff.groupBy("office").agg(F.count_distinct("person_id").alias("employees"))
    monthly = dated_by_office(known_facts(star), star, staff).groupBy("office", "month").agg(sum_tonnes_or_zero("kg").alias("total_t"))
    per_employee = F.try_divide("total_t", "employees").alias("t_per_employee")
    return monthly.join(sizes, "office").select("office", "month", "employees", "total_t", per_employee)


def equipment_replacement_cycle(star: Star) -> DataFrame:
    """Full months between an employee's successive purchases of the same type
    of equipment, to spot early replacements.

    Only the latest version of a purchase counts. Types are compared without
    surrounding spaces and in lower case. One row per employee, type and day;
    the first has no months. Windows run over days with a purchase, which the
    calendar bounds.
    """
    bought = latest_versions(purchase_facts(star).select("emission_id", "person_id", "date_id", "recorded_at"), ["emission_id"])
    types = star.materiel.select("equipment_id", F.lower(F.trim("equipment_type")).alias("equipment_type")).dropna().distinct()
    rows = with_equipment(with_day(bought.where(F.col("person_id").isNotNull()), star.calendar), types)
    daily = rows.groupBy("person_id", "equipment_type", F.col("emission_date").alias("purchase_date")).agg(
        F.count_distinct("emission_id").alias("purchases")
    )
    before = F.lag("purchase_date").over(Window.partitionBy("person_id", "equipment_type").orderBy("purchase_date"))
    months = 12 * (F.year("purchase_date") - F.year("before")) + F.month("purchase_date") - F.month("before")
    unfinished = (F.dayofmonth("purchase_date") < F.dayofmonth("before")).cast("int")
    return daily.withColumn("before", before).withColumn("months_since_prev", (months - unfinished).cast("int")).drop("before")
