"""Exact positions and running sums over a global sort, without hot groups.

A window partitioned by a group sends the whole group to one task. When one
group can hold a third of all rows (one trip category, one means of
transport), that task becomes the job. This operator gets the same numbers
from Spark's distributed sort instead:

1. sort all rows by (group, order); range partitioning splits a large group
   over many partitions, each sorted in its own task;
2. tag each row with its partition and a monotonically increasing id, which
   follows the sort order, and cut the lineage so the tags stay fixed;
3. count (and sum) each group's rows per partition: a small table;
4. per group, add up the counts of the earlier partitions: the offset;
5. position = offset + row number inside (partition, group).

Only step 4 groups by the group key, and it sees at most one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.sources.workspace import shared_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def ordered_positions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str | None = None,
    position: str = "position",
    running: str = "running",
    group_size: str = "group_size",
    group_total: str = "group_total",
) -> DataFrame:
    """Adds `position` (1-based, like row_number over the group in `order`)
    and `group_size` to every row. With `value`, also adds `running`, the sum
    of `value` up to and including the row, and `group_total`.

    Ties in `order` are numbered in an arbitrary but fixed way; end `order` on
    a unique key when the numbering itself must be reproducible.
    """
    groups = list(groups)
    shared_dir(df.sparkSession)
    sort_cols = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    tagged = (
        df.orderBy(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if value is not None:
        aggs.append(F.sum(value).alias("_sum"))
    per_part = tagged.groupBy("_pid", *groups).agg(*aggs)
    earlier = (
        Window.partitionBy(*groups)
        .orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*groups)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    offsets = offsets.withColumn(group_size, F.sum("_cnt").over(whole))
    keep = ["_pid", *groups, "_off", group_size]
    if value is not None:
        offsets = offsets.withColumn(
            "_soff", F.coalesce(F.sum("_sum").over(earlier), F.lit(0).cast(per_part.schema["_sum"].dataType))
        ).withColumn(group_total, F.sum("_sum").over(whole))
        keep += ["_soff", group_total]
    offsets = offsets.select(*keep)

    o = offsets.alias("_o")
    t = tagged.alias("_t")
    joined = t.join(o, _null_safe_on(t, o, ["_pid", *groups]), "inner").select(
        *[F.col(f"_t.{c}") for c in tagged.columns],
        *[F.col(f"_o.{c}") for c in keep if c not in ("_pid", *groups)],
    )
    local = Window.partitionBy("_pid", *groups).orderBy("_seq")
    out = joined.withColumn(position, F.col("_off") + F.row_number().over(local))
    drop = ["_pid", "_seq", "_off"]
    if value is not None:
        local_run = local.rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(running, F.col("_soff") + F.sum(value).over(local_run))
        drop.append("_soff")
    return out.drop(*drop)


def rank_of(q: float, size: str = "group_size") -> Column:
    """ceil(q * n) computed in decimal, so 0.9 * 70 gives 63, not 64."""
    return F.ceil(F.lit(Decimal(str(q))) * F.col(size)).cast("long")


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Per group, the value at position ceil(q * n) of its n non-null values
    sorted ascending, for each named quantile q; the result always is one of
    the group's values. Groups whose values are all null get n = 0 and null
    percentiles. Output: groups, n, one column per quantile name.

    Rows are first counted per (group, value), combining map-side, so the
    ordered scan runs over distinct values with their counts: the running
    count of a value is its last position, and the value at position k is
    the one whose positions span k.
    """
    groups = list(groups)
    counted = df.groupBy(*groups).agg(F.count(value).alias("n"))
    distinct_values = (
        df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_copies"))
    )
    pos = ordered_positions(distinct_values, groups, [F.col(value).asc()], value="_copies")
    last = F.col("running")
    first = F.col("running") - F.col("_copies") + F.lit(1)
    targets = {name: rank_of(q, "group_total") for name, q in quantiles.items()}
    spans = [(first <= t) & (t <= last) for t in targets.values()]
    hit = spans[0]
    for cond in spans[1:]:
        hit = hit | cond
    picks = [
        F.max(F.when((first <= t) & (t <= last), F.col(value))).alias(name) for name, t in targets.items()
    ]
    chosen = pos.where(hit).groupBy(*groups).agg(*picks)
    c = counted.alias("_c")
    h = chosen.alias("_h")
    return c.join(h, _null_safe_on(c, h, groups), "left").select(
        *[F.col(f"_c.{g}") for g in groups],
        F.col("_c.n"),
        *[F.col(f"_h.{name}") for name in quantiles],
    )
