"""Every report and job run straight from a folder of raw tables.

Each function takes a SparkSession and the folder holding the five raw
tables (`<root>/<table>.parquet`) and returns the report with its default
parameters. Jobs that write tables or keep stream state write into a fresh
folder under the session's shared folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carbonstar.plans import (
    dashboard, estimates, inventory, itineraries, levels, publication, quality, questions, stays, trends, travel,
)
from carbonstar.sources.star import Star, load_star, read_raw_star, table_path
from carbonstar.sources.workspace import run_dir
from carbonstar.streaming import corrections, jobs


def over_star(report: Callable[[Star], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A report of the typed star, as a report of the folder that holds its tables."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(load_star(spark, root))

    run.__name__, run.__doc__ = report.__name__, report.__doc__
    return run


def _star(spark: SparkSession, root: str) -> Star:
    return load_star(spark, root)


def _fact_source(root: str) -> str:
    return jobs.file_as_glob(table_path(root, "emission_fact"))


# Dashboard
office_footprint = over_star(dashboard.office_footprint)
office_footprint_sorted = over_star(dashboard.office_footprint_sorted)
equipment_leaders = over_star(dashboard.equipment_leaders)
monthly_missions = over_star(dashboard.monthly_missions)
top_destinations = over_star(dashboard.top_destinations)
monthly_missions_filled = over_star(dashboard.monthly_missions_filled)
emissions_per_employee = over_star(dashboard.emissions_per_employee)
equipment_per_employee = over_star(dashboard.equipment_per_employee)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    from carbonstar.plans.serving import dashboard_refresh as refresh

    return refresh(_star(spark, root), run_dir(spark, "dashboard_refresh"))


# Questions
equipment_impact = over_star(questions.equipment_impact)
equipment_impact_by_type = over_star(questions.equipment_impact_by_type)
mission_impact = over_star(questions.mission_impact)
top_mission_types = over_star(questions.top_mission_types)
top_mission_types_in_month = over_star(questions.top_mission_types_in_month)
mean_traveller_age = over_star(questions.mean_traveller_age)
office_ranking = over_star(questions.office_ranking)
period_comparison = over_star(questions.period_comparison)
office_share = over_star(questions.office_share)
job_office_matrix = over_star(questions.job_office_matrix)
age_band_emissions = over_star(questions.age_band_emissions)

# Trends
office_month_emissions = over_star(trends.office_month_emissions)
office_year_change = over_star(trends.office_year_change)
office_intensity_monthly = over_star(trends.office_intensity_monthly)
equipment_replacement_cycle = over_star(trends.equipment_replacement_cycle)
office_running_total = over_star(trends.office_running_total)
office_rolling_3m = over_star(trends.office_rolling_3m)
monthly_office_rank = over_star(trends.monthly_office_rank)
equipment_type_yearly = over_star(trends.equipment_type_yearly)
equipment_leaders_by_year = over_star(trends.equipment_leaders_by_year)
emissions_cube = over_star(trends.emissions_cube)
monthly_distinct_travellers = over_star(trends.monthly_distinct_travellers)
late_arrival_report = over_star(trends.late_arrival_report)

# Inventory
annual_inventory = over_star(inventory.annual_inventory)
closed_year_revisions = over_star(inventory.closed_year_revisions)
equipment_amortised_monthly = over_star(inventory.equipment_amortised_monthly)


def employee_master(spark: SparkSession, root: str) -> DataFrame:
    return inventory.employee_master(_star(spark, root), run_dir(spark, "employee_master"))


# Travel
destination_emissions = over_star(travel.destination_emissions)
destination_type_matrix = over_star(travel.destination_type_matrix)
destination_canonical_counts = over_star(travel.destination_canonical_counts)
destination_pareto = over_star(travel.destination_pareto)
top_travellers = over_star(travel.top_travellers)
trip_gaps = over_star(travel.trip_gaps)
journey_sessions = over_star(travel.journey_sessions)
first_last_trip = over_star(travel.first_last_trip)
traveller_frequency = over_star(travel.traveller_frequency)
mission_type_percentiles = over_star(travel.mission_type_percentiles)
approx_mission_percentiles = over_star(travel.approx_mission_percentiles)
transport_intensity = over_star(travel.transport_intensity)
cotravel_groups = over_star(travel.cotravel_groups)
transport_shift_savings = over_star(travel.transport_shift_savings)
emission_change_factors = over_star(travel.emission_change_factors)

frequent_itineraries = over_star(itineraries.frequent_itineraries)
office_change_points = over_star(levels.office_change_points)
publishable_trip_statistics = over_star(publication.publishable_trip_statistics)


def destination_typos(spark: SparkSession, root: str) -> DataFrame:
    return stays.destination_typos(_star(spark, root), stays.read_hotel_stays(spark, root))


def unrecorded_trips(spark: SparkSession, root: str) -> DataFrame:
    return stays.unrecorded_trips(_star(spark, root), stays.read_hotel_stays(spark, root))


# Estimates and models
approx_distinct_travellers = over_star(estimates.approx_distinct_travellers)
approx_distinct_destinations = over_star(estimates.approx_distinct_destinations)
approx_top_destinations = over_star(estimates.approx_top_destinations)
monthly_emission_forecast = over_star(estimates.monthly_emission_forecast)
missing_measure_estimate = over_star(estimates.missing_measure_estimate)
intensity_outliers = over_star(estimates.intensity_outliers)
mission_type_classifier = over_star(estimates.mission_type_classifier)
traveller_clusters = over_star(estimates.traveller_clusters)

# Loading and data quality
def star_load(spark: SparkSession, root: str) -> DataFrame:
    return quality.star_load(spark, root, reload=True)


def fact_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_quarantine(_star(spark, root), run_dir(spark, "fact_quarantine"))


fact_dedup = over_star(quality.fact_dedup)
fact_latest_version = over_star(quality.fact_latest_version)
measure_parse_profile = over_star(quality.measure_parse_profile)
orphan_report = over_star(quality.orphan_report)
dimension_key_duplicates = over_star(quality.dimension_key_duplicates)


def enriched_fact_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.enriched_fact_table(_star(spark, root), run_dir(spark, "enriched_fact_table"))


# Streaming
def stream_office_totals(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_star(spark, root)
    return jobs.stream_office_totals(spark, _fact_source(root), raw.personnel, run_dir(spark, "stream_office_totals"))


def stream_monthly_missions_cutoff(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return jobs.stream_monthly_missions_cutoff(
        spark, _fact_source(root), star.calendar, run_dir(spark, "stream_monthly_missions_cutoff")
    )


def stream_arrivals_weekly(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_arrivals_weekly(spark, _fact_source(root), run_dir(spark, "stream_arrivals_weekly"))


def stream_fact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_fact_dedup(spark, _fact_source(root), run_dir(spark, "stream_fact_dedup"))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_star(spark, root)
    return jobs.stream_quarantine(spark, _fact_source(root), raw, run_dir(spark, "stream_quarantine"))


def stream_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_latest_version(spark, _fact_source(root), run_dir(spark, "stream_latest_version"))


def stream_office_deltas(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_star(spark, root)
    return corrections.stream_office_deltas(spark, _fact_source(root), raw.personnel, run_dir(spark, "stream_office_deltas"))


def stream_late_trips(spark: SparkSession, root: str) -> DataFrame:
    trips = jobs.file_as_glob(table_path(root, "mission"))
    return corrections.stream_late_trips(spark, _fact_source(root), trips, run_dir(spark, "stream_late_trips"))
