"""Joins and writes that a few very frequent keys would otherwise send to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(left: DataFrame, groups: DataFrame, key: str, rows: str, total: int) -> DataFrame:
    """Inner join with one row per key, when a few keys may hold most of `left`.

    `rows` is the column of `groups` with the number of rows of `left` that have
    the key, and `total` the number of all rows. At most 10,000 keys can hold a
    ten-thousandth of all rows each, so those are broadcast; every other key is
    small enough to be shuffled.
    """
    is_large = F.col(rows) * 10_000 >= total
    large, small = groups.where(is_large), groups.where(~is_large)
    return left.join(F.broadcast(large), key).unionByName(left.join(small, key))


def join_split(left: DataFrame, right: DataFrame, key: str, by: str, total: int, rows: int = 2000, how: str = "inner") -> DataFrame:
    """Inner or left join with one row per key, which frequent keys of `left` need in several tasks.

    A key with more than `rows` rows, and more than a ten-thousandth of all
    `total` rows, is split by the column `by`; its row of `right` is repeated for
    each part. At most 10,000 keys are, so their sizes are broadcast. Rows without a key, which match nothing, are spread too.
    """
    most = max(rows, total // 10_000)
    parts = F.ceil(F.col("count") / most).cast("int").alias("_parts")
    frequent = F.broadcast(left.groupBy(key).count().where(F.col("count") > most).select(key, parts))
    parts_of_row = F.when(F.col(key).isNull(), F.lit(10_000)).otherwise(F.col("_parts"))
    part = F.coalesce(F.pmod(F.xxhash64(by), parts_of_row), F.lit(0)).cast("int")
    left = left.join(frequent, key, "left").withColumn("_part", part).drop("_parts")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    right = right.join(frequent, key, "left").withColumn("_part", every).drop("_parts")
    return left.join(right, [key, "_part"], how).drop("_part")


def spread_folders(rows: DataFrame, folder: str, folders: int) -> DataFrame:
    """Deal rows for a write partitioned by the column `folder`, of about `folders` values.

    Each folder is written by as many tasks as there are shuffle partitions for it.
    """
    tasks = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // max(1, folders))
    return rows.repartition(folder, F.pmod(F.xxhash64(*rows.columns), F.lit(tasks)))
