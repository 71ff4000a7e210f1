"""Selections on the star: kinds, listed vocabularies, chosen values and periods.

Argument lists are resolved while the plan is built (they are parameters, not
data), so every filter reaches Spark as an `isin` or a comparison with
literals, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.vocab import ALL_OFFICES, JOBS, KINDS, MISSION_TYPES, OFFICES


def kind_is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def kind_known() -> Column:
    return F.col("kind").isin(*KINDS)


def resolve_choice(
    values: Iterable[str] | None, vocabulary: Iterable[str], upper: bool = False
) -> list[str]:
    """Keep the requested values found in the vocabulary; none left means all.

    With upper=True the requested values are upper-cased first (offices).
    Nothing is trimmed, so ' PARIS' is unknown and dropped.
    """
    vocab = list(vocabulary)
    asked = [v.upper() if upper else v for v in (values or [])]
    kept = [v for v in asked if v in vocab]
    return kept or vocab


def resolve_offices(offices: Iterable[str] | None) -> list[str]:
    return resolve_choice(offices, OFFICES, upper=True)


def resolve_jobs(jobs: Iterable[str] | None) -> list[str]:
    return resolve_choice(jobs, JOBS)


def resolve_mission_types(types: Iterable[str] | None) -> list[str]:
    return resolve_choice(types, MISSION_TYPES)


def listed_staff(personnel: DataFrame, office: str = ALL_OFFICES) -> DataFrame:
    """Personnel rows of the listed offices, or of exactly one office.

    A value other than ALL_OFFICES is compared exactly ('paris' keeps nothing).
    """
    staff = personnel.where(F.col("office").isin(*OFFICES))
    if office != ALL_OFFICES:
        staff = staff.where(F.col("office") == F.lit(office))
    return staff


def chosen_staff(
    personnel: DataFrame, offices: Iterable[str] | None, jobs: Iterable[str] | None
) -> DataFrame:
    """Personnel rows whose stored office and job are in the resolved choices."""
    return personnel.where(
        F.col("office").isin(*resolve_offices(offices)) & F.col("job").isin(*resolve_jobs(jobs))
    )


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def dated_between(calendar: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Calendar days in [start, end], both ends included; empty when reversed."""
    return calendar.where(
        F.col("emission_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )


def month_of(day: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month containing `day`."""
    d = as_date(day)
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)
