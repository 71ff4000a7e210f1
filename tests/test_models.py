"""Models and derived jobs checked by held-out accuracy, brute force or
exact round trips."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carbonstar import load_star
from carbonstar.plans import travel
from tests.test_operators import _union_find


@pytest.fixture(scope="module")
def star(spark, test_data_dir):
    return load_star(spark, os.path.join(test_data_dir, "sf0.01"))


def test_cotravel_groups_match_union_find(spark, test_data_dir):
    star = load_star(spark, os.path.join(test_data_dir, "sf0.001"))
    got = {r["person_id"]: (r["group_id"], r["group_size"]) for r in travel.cotravel_groups(star).collect()}
    rows = (
        travel.trips_with_mission(star)
        .where(F.col("person_id").isNotNull() & F.col("date_id").isNotNull() & F.col("destination").isNotNull())
        .select("person_id", "date_id", "destination")
        .toPandas()
    )
    import unicodedata

    rows["key"] = rows["destination"].map(lambda s: unicodedata.normalize("NFC", s.strip()).lower())
    edges = [(p, (d, k)) for p, d, k in zip(rows["person_id"], rows["date_id"], rows["key"])]
    want = _union_find(edges)
    sizes = pd.Series(list(want.values())).value_counts()
    assert got == {p: (g, int(sizes[g])) for p, g in want.items()}
