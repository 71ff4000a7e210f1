"""Golden results on the invented edge-case star (see tests/edge_star.py)."""

import datetime as dt
import tempfile

import pytest

from carbonstar import load_star
from carbonstar.plans import questions
from tests.edge_star import FACT, CALENDAR, write_edge_star

Y2024 = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
JULY = (dt.date(2024, 7, 1), dt.date(2024, 7, 31))


def _star(spark, **replace):
    root = write_edge_star(tempfile.mkdtemp(prefix="run-", dir="/tmp"), **replace)
    return load_star(spark, root, fmt="csv")


@pytest.fixture(scope="module")
def star(spark):
    return _star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(df, places=9):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_equipment_impact_inclusive_period(star):
    got = questions.equipment_impact(star, "PC portable", ["Data Engineer"], ["PARIS"], *JULY)
    assert approx_rows(got) == [(0.5,)]
    assert rows(questions.equipment_impact(star, "Serveur", [], [], *JULY)) == [(0.0,)]


def test_mission_impact_fallbacks(star):
    assert approx_rows(questions.mission_impact(star, [], [], [], *Y2024)) == [(1.5,)]
    assert approx_rows(questions.mission_impact(star, [], [], ["Los Angeles"], *Y2024)) == [(1.5,)]
    assert approx_rows(questions.mission_impact(star, [], [], ["losangeles"], *Y2024)) == [(0.0,)]
    reversed_period = questions.mission_impact(star, [], [], [], Y2024[1], Y2024[0])
    assert rows(reversed_period) == [(0.0,)]


def test_top_mission_types(star):
    assert approx_rows(questions.top_mission_types(star, [], [], *Y2024)) == [("Conference", 1.5), ("Other", 0.125)]
    assert approx_rows(questions.top_mission_types(star, [], [], *JULY)) == [("Conference", 1.5)]
    assert rows(questions.top_mission_types(star, [], [], *Y2024, top_n=0)) == []


def test_top_mission_types_in_month(star):
    got = questions.top_mission_types_in_month(star, "Business Executive", ["PARIS"], dt.date(2024, 7, 15))
    assert approx_rows(got) == [("Conference", 1.0)]


def test_mean_traveller_age(star):
    got = questions.mean_traveller_age(star, ["Vocational Training"], dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    assert rows(got) == [(29.0,)]
    assert rows(questions.mean_traveller_age(star, [], *Y2024)) == [(38.0,)]
    assert rows(questions.mean_traveller_age(star, [], dt.date(2030, 1, 1), dt.date(2030, 2, 1))) == [(0.0,)]


def test_office_ranking_selectors(star):
    all_kinds = [("MADRID", 4.0), ("PARIS", 3.5), ("LONDON", 3.475), ("BERLIN", 0.05)]
    assert approx_rows(questions.office_ranking(star, *Y2024)) == all_kinds
    assert approx_rows(questions.office_ranking(star, *Y2024, selector="materiel_informatique")) == all_kinds
    assert approx_rows(questions.office_ranking(star, *Y2024, selector="mission")) == [
        ("MADRID", 4.0), ("LONDON", 2.875), ("PARIS", 1.5)
    ]
    assert approx_rows(questions.office_ranking(star, *Y2024, selector="materiel")) == [
        ("PARIS", 2.0), ("LONDON", 0.6), ("BERLIN", None)
    ]
    assert len(rows(questions.office_ranking(star, *Y2024, top_n=0))) == 4
    assert approx_rows(questions.office_ranking(star, *Y2024, top_n=2)) == all_kinds[:2]


def test_day_with_time_part_is_whole_day(spark):
    star = _star(spark, calendar=CALENDAR.replace("3;2024-07-31", "3;2024-07-31 10:00:00"))
    got = questions.equipment_impact(star, "PC portable", ["Data Engineer"], ["PARIS"], *JULY)
    assert approx_rows(got) == [(0.5,)]


def test_decimal_comma_is_unreadable_not_an_error(spark):
    fact = FACT.replace("1;1;2;materiel_informatique;200;", "1;1;2;materiel_informatique;12,5;")
    star = _star(spark, emission_fact=fact)
    got = questions.equipment_impact(star, "PC portable", ["Data Engineer"], ["PARIS"], *JULY)
    assert approx_rows(got) == [(0.3,)]
