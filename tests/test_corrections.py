"""Streams with restated and late rows, stopped and resumed at every file (all rows made up for the test)."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from carbonstar.plans.inventory import annual_inventory
from carbonstar.sources.star import RawStar, raw_schema, type_star
from carbonstar.streaming.corrections import stream_late_trips, stream_office_deltas, waiting_trips

STAFF = [(1, "PARIS", "HRD", None), (2, " oslo", "HRD", None), (2, "OSLO", "HRD", None), (3, "OSLO", "HRD", None), (3, "PARIS", "HRD", None)]


def at(day):
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def add_file(spark, rows, table, path):
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("append").parquet(path)


def test_restated_emissions_leave_their_old_office(spark):
    rng = random.Random(2)
    source, out, sent = folder(), folder(), []
    people = spark.createDataFrame(STAFF, raw_schema("personnel"))
    for step in range(4):
        kinds = ("mission", "materiel_informatique", "Mission")
        batch = [
            (i := rng.randint(-70, 70), rng.choice([1, 2, 3, 9, None]), 1, kind := rng.choice(kinds), rng.choice(["5", "-2.5", "n/a", None]), at(1000 * step + 7 * i + len(kind)))
            for _ in range(60)
        ]
        batch = list({(r[0], r[3], r[5]): r for r in batch}.values())
        late = [(500, 1 + step % 2, 1, "mission", "1", at(5000 - step))]  # only its first version, the latest, counts
        sent += batch + late + batch[:5]
        add_file(spark, batch + late + batch[:5], "emission_fact", source)
        found = stream_office_deltas(spark, source, people, out)
        tables = {"emission_fact": sent, "personnel": STAFF}
        star = type_star(RawStar(spark, lambda name: spark.createDataFrame(tables.get(name, []), raw_schema(name))))
        want = annual_inventory(star).groupBy("office").agg(F.sum("emissions"), F.sum("mission_t"), F.sum("equipment_t"))
        assert {(r[0], r[1], round(r[2], 9), round(r[3], 9)) for r in found.collect()} == {(r[0], r[1], round(r[2], 9), round(r[3], 9)) for r in want.collect()}


def test_an_office_without_emissions_disappears(spark):
    source, out = folder(), folder()
    people = spark.createDataFrame(STAFF, raw_schema("personnel"))
    for day, person in ((1, 1), (2, 2)):
        add_file(spark, [(7, person, 1, "mission", "3", at(day))], "emission_fact", source)
        found = stream_office_deltas(spark, source, people, out).collect()
    assert [tuple(r) for r in found] == [("OSLO", 1, 0.003, 0.0)]


def test_trips_are_completed_whichever_side_comes_first(spark):
    facts, missions, out = folder(), folder(), folder()
    sent, known = [], []
    steps = [
        ([(1, 1, 1, "mission", "5", at(1)), (2, 1, 1, "mission", "x", at(1)), (3, None, 1, "materiel_informatique", "5", at(1))], [(9, None, "Rome", "CAR", 1.0, None)]),
        ([(1, 1, 1, "mission", "5", at(1))], [(1, "Other", "Oslo", "PLANE", None, "long")]),
        ([(9, 2, None, "mission", None, at(3))], [(1, "Other", "Oslo", "PLANE", None, "long"), (3, "Other", "Nice", "CAR", 2.0, None)]),
    ]
    for new_facts, new_missions in steps:
        sent += new_facts
        known += new_missions
        add_file(spark, new_facts, "emission_fact", facts)
        add_file(spark, new_missions, "mission", missions)
        done = stream_late_trips(spark, facts, missions, out)
        trips = [f for f in sent if f[3] == "mission"]
        want = sorted((f[0], f[1], m[2]) for f in trips for m in known if m[0] == f[0])
        assert sorted((r["emission_id"], r["person_id"], r["destination"]) for r in done.collect()) == want
        waiting = sorted(f[:5] for f in trips if f[0] not in {m[0] for m in known})
        assert sorted(tuple(r)[:5] for r in waiting_trips(spark, out).collect()) == waiting


def test_late_trips_are_stored_and_not_held_in_memory(spark):
    facts, missions, out = folder(), folder(), folder()
    add_file(spark, [(1, 1, 1, "mission", "5", at(1))], "emission_fact", facts)
    add_file(spark, [(1, "Other", "Oslo", "PLANE", None, "long")], "mission", missions)
    assert stream_late_trips(spark, facts, missions, out).count() == 1
    assert not os.path.exists(f"{out}/_checkpoint/state")
