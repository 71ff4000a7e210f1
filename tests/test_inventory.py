"""The yearly inventory, source extracts and the current-version table on hand-made rows (all invented)."""

import datetime as dt
import os
import tempfile

import pytest
from carbonstar.plans import inventory, travel
from carbonstar.sources.extracts import Extract, load_extracts
from carbonstar.sources.star import RawStar, raw_schema, type_star


def star_of(spark, **tables):
    """A star of the given rows; tables left out are empty."""
    return type_star(RawStar(spark, lambda name: spark.createDataFrame(tables.get(name, []), raw_schema(name))))


def at(*day):
    return dt.datetime(*day, tzinfo=dt.timezone.utc)


CALENDAR = [(1, "2022-12-31"), (2, "2023-01-15"), (3, "2023-06-01 00:00:00"), (4, "2024-01-01")]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_employees_keep_what_their_rows_agree_on(spark, tmp_path):
    staff = [
        (1, " paris ", "data ENGINEER", "01/02/1990"), (1, "PARIS", None, "1990-02-01"), (1, "PARIS", " ", "1990-02-30"),
        (2, "PARIS", "HRD", None), (2, "BERLIN", " intern", None), (2, "BERLIN", "INTERN ", "31/04/1990"), (3, None, "", " 1985-03-04 "),
    ]
    star = star_of(spark, personnel=staff)
    found = inventory.employee_master(star, str(tmp_path / "run"))
    born = dt.date(1990, 2, 1)
    assert rows(found) == {(1, "PARIS", "Data Engineer", born, 3, 0), (2, None, None, None, 3, 2), (3, None, None, dt.date(1985, 3, 4), 1, 0)}
    set_aside = spark.read.parquet(str(tmp_path / "run/contradictory"))
    assert rows(set_aside) == {r for r in staff if r[0] == 2}


def test_changes_of_a_closed_year_are_late_or_corrected(spark):
    facts = [
        (1, 1, 2, "mission", "100", at(2023, 2, 1)), (1, 1, 2, "mission", "100", at(2023, 2, 1)),  # sent twice
        (2, 1, 3, "mission", "50", at(2023, 7, 1)), (2, 1, 3, "mission", "80", at(2024, 2, 1)),  # restated at the closing
        (3, 1, 3, "mission", "7", at(2024, 1, 31, 23)), (4, 1, 3, "mission", "9", at(2024, 5, 1)),
        (5, 1, 2, "mission", "30", at(2023, 3, 1)), (5, 1, 4, "mission", "20", at(2024, 4, 1)),  # moved to the next year
        (6, 1, 9, "mission", "1", at(2023, 3, 1)), (7, 1, 2, "Mission", "1", at(2023, 3, 1)), (8, 1, 2, "mission", None, at(2023, 3, 1)),
    ]
    found = inventory.closed_year_revisions(star_of(spark, emission_fact=facts, calendar=CALENDAR))
    assert rows(found.select("year", "published_t", "late_t", "late", "corrected_t", "corrected", "current_t")) == {
        (2023, 0.157, 0.009, 1, 0.03, 1, 0.196), (2024, 0.02, 0.0, 0, 0.0, 0, 0.02),
    }


def test_purchases_are_spread_over_their_use(spark):
    staff = [(1, "PARIS", "HRD", None), (2, None, "HRD", None), (2, None, "HRD", None)]
    facts = [(1, 1, 1, "30"), (1, 1, 1, "30"), (2, 1, 3, "-6"), (3, 1, 3, None), (4, 2, 4, "9"), (5, 7, 4, "9")]
    facts = [(i, who, day, "materiel_informatique", kg, at(2023, 1, 1)) for i, who, day, kg in facts]
    found = inventory.equipment_amortised_monthly(star_of(spark, emission_fact=facts, personnel=staff, calendar=CALENDAR), months=3)
    assert {(r[0], r[1], r[2], round(r[3] * 1000, 9)) for r in found.collect()} == {
        *(("PARIS", m, 2, 20.0) for m in ("2022-12", "2023-01", "2023-02")), *(("PARIS", m, 2, -2.0) for m in ("2023-06", "2023-07", "2023-08")),
        *((None, m, 2, 6.0) for m in ("2024-01", "2024-02", "2024-03")),
    }


def test_every_emission_counts_once_in_the_inventory(spark):
    staff = [(1, "paris", "HRD", None), (1, "PARIS ", "HRD", None), (2, "PARIS", "HRD", None), (2, "OSLO", "HRD", None)]
    facts = [(1, 1, 2, "mission", "10", at(2023, 2, 1)), (1, 1, 3, "mission", "30", at(2023, 3, 1)), (1, 1, 3, "materiel_informatique", "n/a", at(2023, 3, 1)),
             (2, 2, 2, "mission", "5", at(2023, 3, 1)), (3, None, 9, "mission", "4", at(2023, 3, 1))]
    found = inventory.annual_inventory(star_of(spark, emission_fact=facts * 2, personnel=staff, calendar=CALENDAR))
    assert rows(found) == {("PARIS", 2023, 0.03, 0.0, 0.03, 2, 1), (None, 2023, 0.005, 0.0, 0.005, 1, 0), (None, None, 0.004, 0.0, 0.004, 1, 0)}


def test_factors_add_up_to_the_change(spark):
    staff = [(1, "PARIS", "HRD", None)]
    trips = [(i, "Other", "X", how, km, None) for i, how, km in ((1, "PLANE", 1000.0), (2, "TRAIN", 500.0), (3, "PLANE", 800.0), (4, None, 20.0), (5, "CAR", float("inf")), (6, "CAR", 0.0001))]
    facts = [(1, 2, "300"), (2, 2, "10"), (3, 4, "100"), (4, 4, "3"), (5, 4, "3"), (6, 4, "1"), (3, 1, None)]
    facts = [(i, 1, day, "mission", kg, at(2023, 1, 1)) for i, day, kg in facts]
    found = travel.emission_change_factors(star_of(spark, emission_fact=facts, personnel=staff, mission=trips, calendar=CALENDAR)).collect()
    assert [r["year"] for r in found] == [2024]
    assert found[0]["change_t"] == pytest.approx(-0.206)
    assert sum(found[0][c] for c in ("trips_t", "distance_t", "transport_t", "intensity_t")) == pytest.approx(found[0]["change_t"])


def test_extracts_are_bound_by_their_headers(spark, tmp_path):
    texts = {
        "emission_fact": 'NOTE;KG;Kind of row;ID;DAY;WHO\n"a;b\nc";12.5; mission ;7;2;1\nx;"";mission;8;2;1\n',
        "mission": 'why;trip\n"said ""go""\nand; went";7\n;8\n',
    }
    for name, text in texts.items():
        os.makedirs(tmp_path / name)
        (tmp_path / name / "one.csv").write_text(text, encoding="utf-8")
    extracts = {
        "emission_fact": Extract(str(tmp_path / "emission_fact"), {"emission_id": "ID", "person_id": "WHO", "date_id": "DAY", "kind": "Kind of row", "amount_kg": "KG"}),
        "mission": Extract(str(tmp_path / "mission"), {"mission_id": "trip", "purpose": "why"}),
    }
    star = load_extracts(spark, extracts)
    assert [tuple(map(str, r)) for r in star.fact.orderBy("emission_id").collect()] == [
        ("7", "1", "2", " mission ", "12.500000", "None"), ("8", "1", "2", "mission", "None", "None"),
    ]
    assert rows(star.mission.select("mission_id", "purpose", "transport")) == {(7, 'said "go"\nand; went', None), (8, None, None)}
    with pytest.raises(ValueError, match="no header"):
        load_extracts(spark, {"mission": Extract(str(tmp_path / "mission"), {"mission_id": "id"})}).mission
    with pytest.raises(ValueError, match="no column"):
        load_extracts(spark, {"mission": Extract(str(tmp_path / "mission"), {"id": "trip"})}).mission
