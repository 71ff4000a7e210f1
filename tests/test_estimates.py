"""Sketch-based reports stay within their error bounds of the exact values."""

import math
import os

import pandas as pd
import pytest

from carbonstar import load_star
from carbonstar.plans import travel
from carbonstar.plans.exact_counts import (
    MISSION_KG_VALUES,
)
from carbonstar.plans.sql import over_typed_star
from tests.compare import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, test_data_dir):
    path = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table copy")
    return path


@pytest.fixture(scope="module")
def star(spark, root):
    return load_star(spark, root)


def _exact(sql, root):
    cols, rows = duck_rows(over_typed_star(sql), root)
    return pd.DataFrame(rows, columns=cols)


def _rank_ok(values, value, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= slack * n for p in positions)


def test_exact_and_approx_percentiles(star, root):
    exact = travel.mission_type_percentiles(star).toPandas()
    approx = travel.approx_mission_percentiles(star).toPandas()
    values = _exact(MISSION_KG_VALUES, root)
    values["mission_type"] = values["mission_type"].fillna("<null>")
    groups = {k: list(g["kg"]) for k, g in values.groupby("mission_type")}
    for frame, slack in ((exact, 0.0), (approx, 0.01)):
        for _, r in frame.iterrows():
            key = "<null>" if r["mission_type"] is None else r["mission_type"]
            vals = groups.get(key, [])
            assert r["n"] == len(vals)
            if not vals:
                assert pd.isna(r["p50_kg"]) and pd.isna(r["p90_kg"])
                continue
            assert _rank_ok(vals, r["p50_kg"], 0.5, slack)
            assert _rank_ok(vals, r["p90_kg"], 0.9, slack)
