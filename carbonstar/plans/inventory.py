"""The yearly inventory: clean employees, current emissions, and what changed since a year was closed.

Here every emission counts once, in its current version, and every employee has one
row, however often either was exported. The dashboard's reports count every
matching row instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import MICROS_PER_DAY, ISO_DAY_PATTERN, micros, sum_tonnes_or_zero, sum_tonnes_where, tonnes
from carbonstar.operators.joins import known_facts, purchase_facts
from carbonstar.operators.quality import FACT_KEY, latest_versions
from carbonstar.operators.selection import kind_is
from carbonstar.plans.trends import dated_by_office
from carbonstar.sources.star import Star
from carbonstar.vocab import EQUIPMENT, JOBS, MISSION

ATTRIBUTES = ("office", "job", "birth_date")
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _clean_attributes() -> dict[str, Column]:
    """Each attribute of a personnel row in its usual spelling; null for empty text and impossible days."""
    office, job, born = (F.nullif(F.trim(c), F.lit("")) for c in ATTRIBUTES)
    usual = F.lower(job)
    for name in JOBS:
        usual = F.when(F.lower(job) == name.lower(), name).otherwise(usual)
    day = F.when(born.rlike(ISO_DAY_PATTERN), F.try_to_date(born, "yyyy-MM-dd")).when(born.rlike(DAY_FIRST_PATTERN), F.try_to_date(born, "dd/MM/yyyy"))
    return {"office": F.upper(office), "job": usual, "birth_date": day}


def clean_staff(personnel: DataFrame) -> DataFrame:
    """One row per employee of the raw personnel export.

    An attribute is what the employee's rows agree on, null if they contradict
    each other. `copies` counts the rows, `conflicts` the contradictory attributes.
    """
    cleaned = personnel.select("person_id", *[c.alias(name) for name, c in _clean_attributes().items()])
    ends = [f(name).alias(f"{name}_{f.__name__}") for name in ATTRIBUTES for f in (F.min, F.max)]
    found = cleaned.groupBy("person_id").agg(F.count("*").alias("copies"), *ends)
    agreed = {name: F.col(f"{name}_min") == F.col(f"{name}_max") for name in ATTRIBUTES}
    conflicts = sum(F.when(~same, 1).otherwise(0) for same in agreed.values())
    return found.select("person_id", *[F.when(same, F.col(f"{name}_min")).alias(name) for name, same in agreed.items()], "copies", conflicts.alias("conflicts"))


def employee_master(star: Star, out_dir: str) -> DataFrame:
    """Write one clean row per employee to `<out_dir>/employees`, and return it.

    The unchanged personnel rows of employees with conflicts go to
    `<out_dir>/contradictory`, for correction at the source.
    """
    clean_staff(star.raw.personnel).write.parquet(f"{out_dir}/employees")
    employees = star.spark.read.parquet(f"{out_dir}/employees")
    unclear = employees.where("conflicts > 0").select("person_id")
    star.raw.personnel.join(unclear, "person_id", "left_semi").write.parquet(f"{out_dir}/contradictory")
    return employees


def annual_inventory(star: Star) -> DataFrame:
    """Tonnes per office and year, every emission counted once in its current version.

    The office is what an employee's personnel rows agree on, null when unknown;
    the year is null for days outside the calendar. `unmeasured` emissions have no
    readable measure. Emissions are added up per employee and year before the
    office is looked up, so an account with very many is a few rows by then.
    """
    years = star.calendar.select("date_id", F.year("emission_date").alias("year"))
    measured = {name: F.when(kind_is(kind), F.col("kg_co2e")) for name, kind in (("mission", MISSION), ("equipment", EQUIPMENT))}
    per_person = latest_versions(known_facts(star)).join(years, "date_id", "left").groupBy("person_id", "year").agg(
        *[F.sum(kg).alias(name) for name, kg in measured.items()], F.count("*").alias("emissions"), F.count("kg_co2e").alias("measured")
    )
    staffed = per_person.join(clean_staff(star.raw.personnel).select("person_id", "office"), "person_id", "left")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measured]
    found = staffed.groupBy("office", "year").agg(*sums, F.sum("emissions").alias("emissions"), F.sum("measured").alias("measured"))
    return found.select(
        "office", "year", tonnes(F.col("mission")).alias("mission_t"), tonnes(F.col("equipment")).alias("equipment_t"),
        tonnes(F.col("mission") + F.col("equipment")).alias("total_t"), "emissions", (F.col("emissions") - F.col("measured")).alias("unmeasured"),
    )


def closed_year_revisions(star: Star, days: int = 31) -> DataFrame:
    """Per kind and year, why the tonnes differ from those published when the year was closed.

    A year closes `days` days after its end (UTC). `late` emissions were first
    recorded after that; `corrected` ones had another version then. The tonnes
    published, late and corrected add up to the current ones.

    Which closings a version precedes depends only on when it was recorded, so
    versions are first reduced to the latest for each year of closing. An emission
    has no more rows than there are years after that.
    """
    closing = F.year(F.date_from_unix_date(F.floor((micros("recorded_at") - days * MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")))
    facts = known_facts(star).withColumn("kg", F.coalesce("kg_co2e", F.lit(0).cast("decimal(18,6)")))
    versions = latest_versions(facts.select(*FACT_KEY, "recorded_at", "date_id", "kg", closing.alias("closing")), [*FACT_KEY, "closing"])
    held = versions.groupBy(*FACT_KEY).agg(F.collect_list(F.struct("recorded_at", "closing", "date_id", "kg")).alias("versions"))
    held = held.withColumn("current", F.array_max("versions")).withColumn("date_id", F.col("current.date_id"))
    held = held.join(star.calendar.select("date_id", F.year("emission_date").alias("year")).where("year is not null"), "date_id")
    held = held.withColumn("published", F.array_max(F.filter("versions", lambda v: v["closing"] <= F.col("year"))))
    is_late = F.col("published").isNull()
    is_corrected = F.col("published.recorded_at") != F.col("current.recorded_at")
    change = F.col("current.kg") - F.col("published.kg")
    return held.groupBy("kind", "year").agg(
        sum_tonnes_or_zero("published.kg").alias("published_t"),
        sum_tonnes_where(is_late, "current.kg").alias("late_t"), F.count_if(is_late).alias("late"),
        sum_tonnes_where(is_corrected, change).alias("corrected_t"), F.count_if(F.coalesce(is_corrected, F.lit(False))).alias("corrected"),
        sum_tonnes_or_zero("current.kg").alias("current_t"),
    )


def equipment_amortised_monthly(star: Star, months: int = 48) -> DataFrame:
    """Equipment tonnes per stored office and month, each purchase spread evenly over `months` months of use.

    Purchases are added up per office and month first. Each sum then comes into
    use in its month and leaves `months` later, so the totals are running sums
    over one row per office and month, never a row per purchase and month.
    """
    bought = dated_by_office(purchase_facts(star), star)
    month = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    starts = bought.groupBy("office", month.alias("at")).agg(F.count("*").alias("n"), F.coalesce(F.sum("kg"), F.lit(0)).alias("kg"))
    marks = starts.unionByName(starts.select("office", (F.col("at") + months).alias("at"), (-F.col("n")).alias("n"), (-F.col("kg")).alias("kg")))
    every = starts.groupBy("office").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    every = every.select("office", F.explode(F.sequence("first", F.col("last") + (months - 1))).alias("at"), F.lit(0).alias("n"), F.lit(0).alias("kg"))
    changes = marks.unionByName(every).groupBy("office", "at").agg(F.sum("n").alias("n"), F.sum("kg").alias("kg"))
    so_far = Window.partitionBy("office").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("office", "at", F.sum("n").over(so_far).alias("in_use"), F.sum("kg").over(so_far).alias("kg")).where("in_use > 0")
    label = F.format_string("%04d-%02d", F.floor(F.col("at") / 12).cast("int"), F.pmod("at", F.lit(12)) + 1)
    return running.select("office", label.alias("month"), "in_use", (tonnes(F.col("kg")) / months).alias("amortised_t"))
