"""Operators checked against brute-force versions on small invented rows."""

import random
import tempfile

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from carbonstar.operators.components import connected_components
from carbonstar.operators.ordered import exact_percentiles, ordered_positions
from carbonstar.operators.quality import FACT_COLUMNS, latest_versions
from carbonstar.operators.skew import join_split
from carbonstar.sources.keyed_table import merge_latest, read_keyed_table, write_keyed_table


def _rows_with_hot_group(n=3000, seed=3):
    """Invented rows for the tests."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one group holds about a third of all rows; a null group and ties too
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None])
        v = rnd.choice([None, float(rnd.randint(-5, 40))])
        rows.append((i, g, v))
    return rows


def test_ordered_positions_match_row_number(spark):
    df = spark.createDataFrame(_rows_with_hot_group(), "id long, g string, v double").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = ordered_positions(df, ["g"], [F.col("v").asc_nulls_last(), F.col("id").asc()], value="v")
        got = {r["id"]: (r["position"], r["running"], r["group_size"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), F.col("id").asc())
    want = df.select(
        "id",
        F.row_number().over(w).alias("p"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
    ).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r["id"]] == (r["p"], r["r"], r["n"])


def test_exact_percentiles_brute_force(spark):
    rows = _rows_with_hot_group(2000, seed=5)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    groups = {}
    for _, g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g]["n"] == n
        # ceil(q * n) in exact arithmetic
        assert got[g]["p50"] == vals[(5 * n + 9) // 10 - 1]
        assert got[g]["p90"] == vals[(9 * n + 9) // 10 - 1]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_event = {}
    for m, e in edges:
        by_event.setdefault(e, set()).add(m)
    linked = set()
    for members in by_event.values():
        members = sorted(members)
        if len(members) < 2:
            continue
        linked.update(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for m in linked:
        comps.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in comps.values() for m in ms}


def test_components_match_union_find(spark):
    # invented links between invented members
    rnd = random.Random(11)
    # a chain 1-2-...-30 (long diameter), a crowded event, and random links
    edges = [(i, f"chain{i}") for i in range(1, 31)] + [(i + 1, f"chain{i}") for i in range(1, 30)]
    edges += [(m, "crowd") for m in range(100, 160)]
    edges += [(rnd.randint(200, 400), f"r{rnd.randint(0, 150)}") for _ in range(400)]
    edges += [(999, "alone")]
    df = spark.createDataFrame(edges, "m long, e string")
    got = {r["m"]: r["component"] for r in connected_components(df, "m", "e").collect()}
    assert got == _union_find(edges)


def _fact(i, kind, at, amount="1.0"):
    """An invented fact row for the tests."""
    import datetime as dt

    return (i, 10, 20240101, kind, amount, dt.datetime(2024, 1, 1) + dt.timedelta(days=at))


def test_merge_is_idempotent_and_keeps_latest(spark):
    schema = "emission_id long, person_id long, date_id long, kind string, amount_kg string, recorded_at timestamp"
    old = [_fact(1, "mission", 0), _fact(2, "mission", 0), _fact(2, "mission", 5, "2.0"), _fact(1, "Mission", 1)]
    batch = [_fact(1, "mission", 3, "9"), _fact(2, "mission", 1, "old"), _fact(3, "mission", 2), _fact(3, "mission", 2)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    write_keyed_table(latest_versions(spark.createDataFrame(old, schema)), path)
    b = spark.createDataFrame(batch, schema)
    merge_latest(spark, path, b)
    first = sorted(tuple(r) for r in read_keyed_table(spark, path).select(*FACT_COLUMNS).collect())
    merge_latest(spark, path, b)
    second = sorted(tuple(r) for r in read_keyed_table(spark, path).select(*FACT_COLUMNS).collect())
    everything = spark.createDataFrame(old + batch, schema)
    want = sorted(tuple(r) for r in latest_versions(everything).collect())
    assert first == want == second
    assert {(r[0], r[3], r[4]) for r in first} == {(1, "mission", "9"), (2, "mission", "2.0"), (3, "mission", "1.0"), (1, "Mission", "1.0")}


@pytest.mark.parametrize("finished_writes", [0, 1])
def test_interrupted_merge_loses_nothing(spark, monkeypatch, finished_writes):
    schema = "emission_id long, person_id long, date_id long, kind string, amount_kg string, recorded_at timestamp"
    old = spark.createDataFrame([_fact(i, "mission", 0) for i in range(40)] + [_fact(None, None, 0)], schema)
    batch = spark.createDataFrame([_fact(i, "mission", 3, "9") for i in range(30, 50)] + [_fact(None, None, 0)], schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    write_keyed_table(latest_versions(old), path)

    def rows(df):
        return sorted(map(str, df.select(*FACT_COLUMNS).collect()))

    write, done = DataFrameWriter.parquet, []

    def stopping(self, *args, **kwargs):
        if len(done) == finished_writes:
            raise KeyboardInterrupt
        done.append(write(self, *args, **kwargs))

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(KeyboardInterrupt):
            merge_latest(spark, path, batch)
    assert rows(read_keyed_table(spark, path)) == rows(latest_versions(old))
    merge_latest(spark, path, batch)
    assert rows(read_keyed_table(spark, path)) == rows(latest_versions(old.unionByName(batch)))


def test_split_join_keeps_rows_without_a_key(spark):
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(None, i) for i in range(50)] + [(2, 0), (3, 0)], "k int, v int")
    right = spark.createDataFrame([(1, "a"), (2, "b")], "k int, found string")
    got = join_split(left, right, "k", "v", 102, rows=10, how="left")
    assert sorted(map(str, got.collect())) == sorted(map(str, left.join(right, "k", "left").collect()))
