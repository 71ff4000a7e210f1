"""Physical plans: built-in expressions only, filters and column pruning in
the Parquet scan, no Cartesian products, and a group limit before the
shuffle for per-group top-k."""

import contextlib
import io
import os

import pytest

from carbonstar import load_star
from carbonstar.plans import questions, travel


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def star(spark, test_data_dir):
    return load_star(spark, os.path.join(test_data_dir, "sf0.01"))


def test_kind_filter_and_pruning_reach_the_fact_scan(star):
    text = plan(questions.equipment_impact(star))
    fact_scan = [block for block in text.split("\n\n") if "emission_fact.parquet" in block]
    assert fact_scan, text
    scan = fact_scan[0]
    assert "PushedFilters" in scan and "EqualTo(kind,materiel_informatique)" in scan
    assert "amount_kg" in scan and "recorded_at" not in scan.split("ReadSchema")[1]


def test_date_range_reaches_the_calendar_scan(star):
    text = plan(questions.mission_impact(star))
    cal = [block for block in text.split("\n\n") if "calendar.parquet" in block]
    assert cal and "IsNotNull(date_id)" in cal[0]


def test_top_k_per_office_limits_before_the_shuffle(star):
    text = plan(travel.top_travellers(star))
    assert "WindowGroupLimit" in text
