"""Day boundaries are midnight UTC whatever the session time zone."""

import os

from carbonstar import load_star
from carbonstar.plans import travel, trends


def test_results_do_not_depend_on_session_time_zone(spark, test_data_dir):
    star = load_star(spark, os.path.join(test_data_dir, "sf0.001"))
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = (
                sorted(tuple(r) for r in trends.late_arrival_report(star).collect()),
                sorted(tuple(r) for r in travel.trip_gaps(star).collect()),
                sorted(tuple(r) for r in trends.monthly_distinct_travellers(star).collect()),
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/Los_Angeles"] == results["Asia/Tokyo"]
