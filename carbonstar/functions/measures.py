"""Typing of raw text columns and the unit and date arithmetic of the reports.

Every function returns a Column made of built-in Spark expressions, so it stays
inside whole-stage code generation and never raises on dirty input, whatever
the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure is a number when, with surrounding spaces trimmed, it is an
# optional minus sign, digits and an optional '.' fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
KG_TYPE = "decimal(18,6)"
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: str | Column) -> Column:
    """True when the text is a readable measure; False for junk and null."""
    t = F.trim(_col(text))
    return F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False))


def parse_kg(text: str | Column) -> Column:
    """Measure text as decimal(18,6) kg; null for anything unreadable."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(KG_TYPE)).cast(KG_TYPE)


def parse_day(text: str | Column) -> Column:
    """Calendar day from the first ten characters ('2024-07-31 00:00:00' too)."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def parse_iso_date(text: str | Column) -> Column:
    """A date when the text is a real yyyy-MM-dd day, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def tonnes(kg_sum: Column) -> Column:
    """An exact decimal kg sum as tonnes (double, unrounded)."""
    return kg_sum.cast("double") / F.lit(1000.0)


def sum_tonnes(kg: str | Column = "kg_co2e") -> Column:
    """Sum of kg in tonnes; null when every measure is null."""
    return tonnes(F.sum(_col(kg)))


def sum_tonnes_or_zero(kg: str | Column = "kg_co2e") -> Column:
    """Sum of kg in tonnes; 0.0 when every measure is null or nothing matched."""
    return F.coalesce(sum_tonnes(kg), F.lit(0.0))


def sum_tonnes_where(cond: Column, kg: str | Column = "kg_co2e") -> Column:
    """Zero-filled tonnes over the rows meeting a condition."""
    return F.coalesce(tonnes(F.sum(F.when(cond, _col(kg)))), F.lit(0.0))


def month_label(day: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def year_of(day: str | Column) -> Column:
    return F.year(_col(day))


def age_in_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years: day difference over 365.25, floored (not calendar age)."""
    return F.floor(F.datediff(_col(on), _col(birth)) / F.lit(365.25))


def day_start_micros(day: str | Column) -> Column:
    """Microseconds since the epoch at midnight UTC starting a date.

    Independent of the session time zone.
    """
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (time-zone independent)."""
    return F.unix_micros(_col(ts))


def round_half_away(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded to `places` decimals, halves away from zero.

    Computed with integer arithmetic on exact integer inputs, so the result
    does not depend on the floating-point representation of the mean.
    """
    scale = 10**places
    num = F.abs(total).cast("long") * F.lit(2 * scale) + count
    den = count * F.lit(2)
    whole = (num - F.pmod(num, den)).cast("double") / den
    return F.signum(total) * whole / F.lit(float(scale))
