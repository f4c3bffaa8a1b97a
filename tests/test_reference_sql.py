"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck

from tapline import entrypoints as E
from tapline.operators import reference_sql

CASES = [
    ("page_profile", E.page_profile, "page_profile"),
    ("run_outcomes", E.run_outcomes, "run_outcomes"),
    ("check_volume", E.check_volume, "check_volume"),
    ("fetch_retry_summary", E.fetch_retry_summary, "fetch_retry_summary"),
    ("duplicate_page_rows", E.duplicate_page_rows, "duplicate_page_rows"),
    ("late_landed_pages", E.late_landed_pages, "late_landed_pages"),
    ("run_catalog", E.run_catalog, "run_catalog"),
    ("latest_run_per_day", E.latest_run_per_day, "latest_run_per_day"),
    ("latest_valid_snapshot", E.latest_valid_snapshot, "latest_valid_snapshot"),
    ("feed_freshness", E.feed_freshness, "feed_freshness"),
    ("skip_ingested_days", E.skip_ingested_days, "skip_ingested_days"),
    ("run_identity", E.run_identity, "run_identity"),
    ("midnight_straddle_runs", E.midnight_straddle_runs, "midnight_straddle_runs"),
    ("retention_sweep", E.retention_sweep, "retention_sweep"),
    ("filter_trusted", E.filter_trusted, "filter_trusted"),
    ("count_by_location", E.count_by_location, "count_by_location"),
    ("count_by_location_strict", E.count_by_location_strict, "count_by_location_strict"),
    ("gold_gate_report", E.gold_gate_report, "gold_gate_report"),
    ("location_rollup", E.location_rollup, "location_rollup"),
    ("bronze_ingest", E.bronze_ingest, "bronze_ingest"),
    ("run_duration", E.run_duration, "run_duration"),
    ("stale_venues", E.stale_venues, "stale_venues"),
]


def test_publish_gold_matches_reference_sql(spark, sf001):
    rows = E.publish_gold(spark, sf001)
    spark_only, sql_only = diff(rows, duck(sf001), reference_sql("count_by_location"))
    assert not spark_only and not sql_only


@pytest.mark.parametrize("name,fn,sql_name", [
    ("feed_freshness", E.feed_freshness, "feed_freshness"),
    ("retention_sweep", E.retention_sweep, "retention_sweep"),
    ("run_identity", E.run_identity, "run_identity"),
    ("midnight_straddle_runs", E.midnight_straddle_runs, "midnight_straddle_runs"),
])
def test_results_do_not_depend_on_session_zone(spark, sf001, name, fn, sql_name):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        spark_only, sql_only = diff(fn(spark, sf001), duck(sf001), reference_sql(sql_name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not spark_only and not sql_only
