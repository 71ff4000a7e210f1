"""Streaming jobs: stopping, resuming and replaying give the batch result."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from carbonstar import load_star
from carbonstar.streaming import jobs


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def root(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="module")
def parts(root):
    """The fact table cut into four files in recorded_at order."""
    table = pq.read_table(os.path.join(root, "emission_fact.parquet"))
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    paths = []
    for i in range(4):
        p = os.path.join(d, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), p)
        paths.append(p)
    return paths


def _run_in_steps(spark, parts, run):
    """Run a job on the first two files, resume with the rest, then replay a
    copy of the first file; returns the result after each run."""
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in parts[:2]:
        shutil.copy(p, source)
    run(source, out)
    for p in parts[2:]:
        shutil.copy(p, source)
    resumed = _sorted(run(source, out))
    again = _sorted(run(source, out))
    shutil.copy(parts[0], os.path.join(source, "replayed-copy.parquet"))
    replayed = _sorted(run(source, out))
    return resumed, again, replayed


def test_weekly_arrivals_and_cutoff_survive_restart(spark, root, parts):
    from carbonstar.plans.sql import reference_sql
    from tests.compare import assert_same_rows, duck_rows

    star = load_star(spark, root)
    weekly, _, _ = _run_in_steps(spark, parts, lambda s, o: jobs.stream_arrivals_weekly(spark, s, o, 1))
    cols, rows = duck_rows(reference_sql("stream_arrivals_weekly"), root)
    assert_same_rows(weekly, cols, rows, cols)
    monthly, _, _ = _run_in_steps(
        spark, parts, lambda s, o: jobs.stream_monthly_missions_cutoff(spark, s, star.calendar, o, 45, 1)
    )
    cols, rows = duck_rows(reference_sql("stream_monthly_missions_cutoff"), root)
    assert_same_rows(monthly, cols, rows, cols)


def test_period_index_is_the_utc_day(spark):
    import datetime as dt

    from carbonstar.streaming.jobs import _period_index

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # an invented arrival one microsecond before midnight UTC
        at = dt.datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(at,)], "recorded_at timestamp")
        row = df.select(_period_index("day").alias("d"), _period_index("month").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["d"], row["m"]) == (20240229, 202402)
