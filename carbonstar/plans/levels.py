"""Months in which an office's trip emissions moved to a lastingly different level."""

from __future__ import annotations

import math
from decimal import Decimal, localcontext
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonstar.operators.joins import trip_facts
from carbonstar.operators.selection import listed_staff
from carbonstar.plans.trends import dated_by_office
from carbonstar.sources.star import Star


def level_starts(series: list[int], shortest: int) -> list[int]:
    """Where the segments of the best cut of a series start.

    The best cut has the least sum of squared deviations from each segment's mean,
    plus a penalty for every segment: 3 ln(n) times half the mean squared difference
    of neighbours. Among equals, fewer segments win, then earlier starts. Whole numbers
    keep the comparison exact: deviations are multiplied by a number that every length divides.
    """
    n = len(series)
    scale = math.lcm(*range(1, n + 1))
    sums, squares = ([0, *accumulate(v)] for v in (series, [y * y for y in series]))

    def spread(a: int, b: int) -> int:
        return scale * (squares[b] - squares[a]) - scale // (b - a) * (sums[b] - sums[a]) ** 2

    best, cuts = {0: (0, ())}, []
    for k in range(1, n // shortest + 1):
        best = {
            b: min((cost + spread(a, b), (*starts, a)) for a, (cost, starts) in best.items() if b - a >= shortest)
            for b in range(k * shortest, n + 1)
        }
        cuts.append(best[n])
    with localcontext(prec=100):
        penalty = 3 * Decimal(n).ln() * scale * sum((b - a) ** 2 for a, b in pairwise(series)) / (2 * (n - 1))
        return list(min((cost + k * penalty, k, starts) for k, (cost, starts) in enumerate(cuts, 1))[2])


def office_change_points(star: Star, first_month: str = "2019-01", months: int = 84, shortest: int = 6) -> DataFrame:
    """Per listed office, the spans of months in which its trip tonnes kept one level, and the change between them.

    Spark adds up the months; each office's short series is then cut in a task of its own.
    """
    base = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    staff = listed_staff(star.personnel)
    at = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1 - base
    monthly = dated_by_office(trip_facts(star), star, staff).groupBy("office", at.alias("at")).agg(F.sum("kg").alias("kg"))
    monthly = monthly.where((F.col("at") >= 0) & (F.col("at") < months))
    series = staff.select("office").distinct().join(monthly, "office", "left")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        grams = [0] * months  # millionths of a kg
        for at, kg in zip(rows["at"], rows["kg"], strict=True):
            if kg is not None:
                grams[int(at)] = int(kg.scaleb(6))
        ends = [*level_starts(grams, shortest), months]
        out = []
        for a, b in pairwise(ends):
            mean = sum(grams[a:b]) / ((b - a) * 10**9)
            month = f"{(base + a) // 12:04d}-{(base + a) % 12 + 1:02d}"
            out.append((rows["office"].iat[0], month, b - a, mean, mean - out[-1][3] if out else None))
        return pd.DataFrame(out, columns=["office", "start_month", "months", "mean_t", "change_t"])

    return series.groupBy("office").applyInPandas(cut, "office string, start_month string, months int, mean_t double, change_t double")
