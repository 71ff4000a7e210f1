"""Connected components by contraction.

Every node points to its smallest neighbour, or to itself. Following the pointers
to their ends merges whole groups at once, and the links between different
ends make up the next, smaller graph. Each step is written to the shared folder,
so it is computed once and outlives lost executors. Nodes with very many links
are aggregated before they are joined, and joins split their rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonstar.operators.skew import join_counted
from carbonstar.sources.workspace import run_dir, shuffles_freed


def _follow(rows: DataFrame, column: str, ends: DataFrame, total: int) -> DataFrame:
    """`rows` with the values of `column` replaced by what `ends` (node, root) has for them, if anything."""
    used = rows.groupBy(column).agg(F.count("*").alias("_n"))
    used = used.join(ends.select(F.col("node").alias(column), F.col("root").alias("_to")), column, "left")
    joined = join_counted(rows, used.withColumn("_to", F.coalesce("_to", column)), column, "_n", total)
    return joined.select(*[F.col("_to").alias(c) if c == column else F.col(c) for c in rows.columns])


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of `links`; root is the smallest node it is connected with."""
    spark, steps = links.sparkSession, count()
    folder = run_dir(spark, "components")

    def written(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        with shuffles_freed(spark):
            df.write.parquet(path)
        return spark.read.parquet(path)

    links = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")))
    labels = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = written(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
        nodes = ends.count()
        while True:
            further = _follow(ends.withColumn("old", F.col("root")), "root", ends, nodes)
            further = written(further)
            ends = further.select("node", "root")
            if further.where("root != old").isEmpty():
                break
        labels = ends if labels is None else written(_follow(labels, "root", ends, total))
        total = nodes if labels is ends else total
        size = links.count()
        links = _follow(_follow(links, "a", ends, size), "b", ends, size).where("a != b").distinct()
        links = written(links)
        if links.isEmpty():
            return labels


def connected_components(edges: DataFrame, member: str, event: str) -> DataFrame:
    """Components of members linked through shared events.

    edges: (member, event) rows. Returns (member, component) for every
    member that shares at least one event with another member, where
    component is the smallest member id of its component. Each event links its
    members to the smallest one, so a crowded event never makes pairs.
    """
    rows = edges.select(F.col(member).alias("m"), F.col(event).alias("e")).distinct()
    events = rows.groupBy("e").agg(F.min("m").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = join_counted(rows, events, "e", "n", edges.count()).where("m != first")
    return components(links, "m", "first").select(F.col("node").alias(member), F.col("root").alias("component"))
