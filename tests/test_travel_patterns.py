"""Typos, itineraries, change points and publishable groups against plain versions (all rows made up for the test)."""

import itertools
import random
from math import log

import pytest

from carbonstar.operators.places import one_edit_apart
from carbonstar.plans.itineraries import frequent_itineraries
from carbonstar.plans.levels import level_starts, office_change_points
from carbonstar.plans.publication import publishable_trip_statistics
from carbonstar.plans.stays import HOTEL_STAY, destination_typos, unrecorded_trips
from tests.test_inventory import at, star_of


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    out |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return out - {word}


def test_words_one_edit_apart_equal_all_pairs(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abé𝄞", k=rng.randint(0, 6))) for _ in range(400)})
    left, right = words[::2], words[1::2] + words[:20]
    found = one_edit_apart(spark.createDataFrame([(w,) for w in left], "a string"), "a", spark.createDataFrame([(w,) for w in set(right)], "b string"), "b")
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in left for b in set(right) & edits(a, "abé𝄞"))


def test_typos_take_the_destination_with_most_trips(spark):
    missions = [(i, "Other", where, "CAR", 1.0, None) for i, where in enumerate(["Lyon", " lyon ", "LION", "Lion", "Lion", None, "Oslo"])]
    stays = spark.createDataFrame([(1, 1, "lon", 1), (1, 1, " LON", 1), (1, 1, "Oslo ", 1), (1, 1, "olso", 1), (2, 1, "zzz", 1), (2, 1, None, 1)], HOTEL_STAY)
    found = {tuple(r) for r in destination_typos(star_of(spark, mission=missions), stays).collect()}
    assert found == {("lon", 2, 2, "lion"), ("olso", 1, 1, "oslo"), ("zzz", 1, 0, None)}


def test_only_stays_without_a_trip_nearby_are_unrecorded(spark):
    calendar = [(d, f"2023-01-{d:02d}") for d in range(1, 32)]
    missions = [(1, None, "Lyon", None, None, None), (2, None, None, None, None, None)]
    facts = [(1, 1, 10, "mission", "1", at(2023, 2, 1)), (2, 1, 20, "mission", "1", at(2023, 2, 1)), (5, 2, 10, "mission", "1", at(2023, 2, 1)), (1, 3, 10, "Mission", "1", at(2023, 2, 1))]
    stays = [
        (1, 12, "lyno", 1), (1, 13, "Lyon", 2), (1, 13, "LYON ", None), (1, 10, "Oslo", None), (1, 8, None, 1), (1, 22, "Oslo", 1), (1, 23, None, 4),
        (2, 9, "Oslo", 1), (3, 10, "Lyon", 1), (1, 99, "Oslo", 1), (1, None, "Oslo", 1),
    ]
    star = star_of(spark, calendar=calendar, mission=missions, emission_fact=facts)
    found = unrecorded_trips(star, spark.createDataFrame(stays, HOTEL_STAY)).collect()
    assert {(r[0], r[1].day, r[2], r[3]) for r in found} == {(1, 13, "lyon", 2), (1, 10, "oslo", None), (1, 23, None, 4), (3, 10, "lyon", 1)}


def plain_itineraries(facts, places, least):
    """Every itinerary of every journey, by trying all choices of days and places."""
    found = {}
    for person in {f[1] for f in facts}:
        days = sorted({f[2] for f in facts if f[1] == person})
        journeys = [[days[0]]]
        for day in days[1:]:
            journeys[-1].append(day) if day - journeys[-1][-1] <= 3 else journeys.append([day])
        for journey in journeys:
            seen = [{places[f[0]] for f in facts if f[1] == person and f[2] == day} - {None} for day in journey]
            for n in range(2, len(journey) + 1):
                for chosen in itertools.combinations(seen, n):
                    for way in itertools.product(*chosen):
                        if all(a != b for a, b in itertools.pairwise(way)):
                            found.setdefault(way, set()).add((person, journey[0]))
    return {(way, len(where), len({p for p, _ in where})) for way, where in found.items() if len(where) >= least}


def test_itineraries_equal_all_choices(spark):
    rng = random.Random(4)
    places = {i: rng.choice(["a", "b", "c", "d", None]) for i in range(40)}
    facts = [(rng.randrange(40), rng.randrange(12), rng.randint(1, 31)) for _ in range(260)]
    star = star_of(
        spark, calendar=[(d, f"2023-01-{d:02d}") for d in range(1, 32)], mission=[(i, None, p, None, None, None) for i, p in places.items()] * 2,
        emission_fact=[(i, who, day, "mission", None, at(2023, 1, 1)) for i, who, day in facts],
    )
    found = {(tuple(r[0]), r[1], r[2]) for r in frequent_itineraries(star, journeys=4).collect()}
    assert found == plain_itineraries(facts, places, 4) and max(len(way) for way, _, _ in found) > 3
    assert frequent_itineraries(star_of(spark)).count() == 0


def test_level_starts_equal_all_cuts():
    rng = random.Random(5)
    for _ in range(30):
        n, shortest = rng.randint(6, 13), 3
        series = [rng.choice([0, 1, 5]) + (4 if i > n // 2 else 0) for i in range(n)]
        v = sum((b - a) ** 2 for a, b in itertools.pairwise(series)) / (2 * (n - 1))

        def cost(starts):
            parts = [series[a:b] for a, b in itertools.pairwise([*starts, n])]
            return round(sum(sum((y - sum(p) / len(p)) ** 2 for y in p) for p in parts) + 3 * log(n) * v * len(parts), 9)

        cuts = [(0, *c) for k in range(n) for c in itertools.combinations(range(1, n), k) if all(b - a >= shortest for a, b in itertools.pairwise([0, *c, n]))]
        assert tuple(level_starts(series, shortest)) == min(cuts, key=lambda c: (cost(c), len(c), c))
    assert level_starts([3] * 84, 6) == [0]


def test_a_lasting_change_is_found(spark):
    calendar = [(12 * y + m, f"{y}-{m:02d}-03") for y in range(2019, 2026) for m in range(1, 13)]
    facts = [(1, 1, d, "mission", "100" if d < 12 * 2022 + 4 else "300", at(2026, 1, 1)) for d, _ in calendar]
    star = star_of(spark, calendar=calendar, emission_fact=facts, personnel=[(1, "PARIS", None, None), (2, "BERLIN", None, None)])
    found = sorted(map(tuple, office_change_points(star).collect()), key=lambda r: r[:2])
    assert found == [("BERLIN", "2019-01", 84, 0.0, None), ("PARIS", "2019-01", 39, 0.1, None), ("PARIS", "2022-04", 45, 0.3, pytest.approx(0.2))]


def test_no_published_row_describes_fewer_people(spark):
    staff = [(i, "PARIS" if i < 8 else "OSLO", "HRD" if i < 5 else "Economist", None) for i in range(11)]
    missions = [(i, None, "Lyon" if i % 2 else "Nice", None, None, None) for i in range(40)] + [(3, None, "Rome", None, None, None)]
    facts = [(i, i % 12 if i < 36 else None, 1, "mission", "1", at(2023, 1, 1 + i // 12)) for i in range(40)] * 2
    found = publishable_trip_statistics(star_of(spark, personnel=staff, mission=missions, emission_fact=facts), travellers=3).collect()
    assert all(r["travellers"] >= 3 for r in found)
    assert sum(r["trips"] for r in found) <= 36
    assert (3, "PARIS", "HRD", "nice", 3, 9) in {tuple(r)[:6] for r in found}
