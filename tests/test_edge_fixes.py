"""Edge cases with made-up values: stray line breaks, chains, and streams without files."""

import random

import pytest
from pyspark.sql import functions as F

from carbonstar.functions.measures import is_number, parse_iso_date, parse_kg
from carbonstar.operators.components import components
from carbonstar.plans import travel
from carbonstar.sources.csv import read_text_table
from carbonstar.sources.star import load_star
from carbonstar.streaming import jobs


def test_a_final_line_break_is_no_part_of_a_number_or_day(spark):
    df = spark.createDataFrame([("12.5\n", "2024-01-31\n"), ("12.5", "2024-01-31")], "kg string, day string")
    rows = df.select(is_number("kg"), parse_kg("kg"), parse_iso_date("day")).collect()
    assert tuple(rows[0]) == (False, None, None) and None not in tuple(rows[1])


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_of_long_chains_and_crowded_nodes(spark, shape):
    rng = random.Random(3)
    names = rng.sample(range(10**6), 700)
    links = {
        "chain": list(zip(names, names[1:], strict=False)),
        "star": [(names[0], n) for n in names],
        "random": [(rng.choice(names), rng.choice(names)) for _ in range(450)],
    }[shape]
    root = {n: n for pair in links for n in pair}
    for a, b in links:
        if root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert dict(found.collect()) == root


def test_pareto_comes_in_order(spark, test_data_dir):
    positions = [r["position"] for r in travel.destination_pareto(load_star(spark, f"{test_data_dir}/sf0.001")).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_streams_start_before_the_first_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    people = spark.createDataFrame([(1, "PARIS")], "person_id long, office string")
    out = jobs.stream_office_totals(spark, str(tmp_path / "in"), people, str(tmp_path / "out"))
    assert out.columns == ["office", "mission_t", "equipment_t"] and out.count() == 0


def test_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id;purpose\n1;"two\nlines"\n2;one\n', encoding="utf-8")
    rows = read_text_table(spark, str(tmp_path / "t.csv"), line_breaks=True).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "two\nlines"), ("2", "one")]
    assert read_text_table(spark, str(tmp_path / "t.csv")).where(F.col("id") == "2").count() == 1
