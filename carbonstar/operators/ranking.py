"""Ordering, top-k and winner-per-group over aggregated results.

Orders spell out null placement, because engines differ in their defaults,
and always end on a key so that ties are broken the same way every time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in an order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def optional_limit(df: DataFrame, order: Sequence[Column], top_n: int | None) -> DataFrame:
    """Ordered rows, limited only when top_n is neither None nor 0."""
    ordered = df.orderBy(*order)
    return ordered.limit(top_n) if top_n else ordered


def number_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Adds a 1-based row number per group in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))


def first_k_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first k rows of each group, numbered.

    The filter on the row number lets Spark insert a per-task group limit
    before the shuffle, so only k rows per group and task are exchanged.
    """
    return number_within(df, groups, order, name).where(F.col(name) <= k)


def leaders(
    stats: DataFrame,
    groups: Sequence[str],
    label: str,
    count_col: str,
    sum_col: str,
) -> DataFrame:
    """Per group: the label with the most rows (with its count) and the label
    with the largest sum, null sums last; ties go to the label first in
    ascending order, null label last.

    One aggregation: each winner is the label with the smallest ordering
    struct, (-count, label is null, label) and (sum is null, -sum, label is
    null, label), so no window sorts the groups.
    """
    lab = F.col(label)
    by_count = F.struct(-F.col(count_col), lab.isNull(), lab)
    by_sum = F.struct(F.col(sum_col).isNull(), -F.col(sum_col), lab.isNull(), lab)
    return stats.groupBy(*groups).agg(
        F.min_by(lab, by_count).alias("most_bought_type"),
        F.max(F.col(count_col)).alias("purchases"),
        F.min_by(lab, by_sum).alias("top_emitting_type"),
    )
