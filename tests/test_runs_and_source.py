"""Run selection on hand-made markers, and the paged source on made-up pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline.operators import runs as R

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
T = dt.datetime(2024, 3, 2, 12, 0, 0)
MARKER_SCHEMA = "feed string, ingestion_date date, run_id string, file_name string, content string, modified_at timestamp"


def markers(spark, rows):
    return spark.createDataFrame(rows, MARKER_SCHEMA)


def test_valid_pointer_beats_newer_run(spark):
    m = markers(spark, [
        ("f", D1, "20240301_010000", "_SUCCESS", "{}", T),
        ("f", D1, "20240301_020000", "_SUCCESS", "{}", T),
        ("f", D1, None, "_LATEST", "20240301_010000\n", T),
    ])
    r = R.latest_run_per_day(m).first()
    assert (r.run_id, r.by_pointer) == ("20240301_010000", True)


def test_pointer_to_uncommitted_run_falls_back(spark):
    m = markers(spark, [
        ("f", D1, "20240301_010000", "_SUCCESS", "{}", T),
        ("f", D1, None, "_LATEST", "20240301_090000", T),
        ("f", D2, None, "_LATEST", "20240302_010000", T),
    ])
    rows = R.latest_run_per_day(m).collect()
    assert [(r.ingestion_date, r.run_id, r.by_pointer) for r in rows] == [(D1, "20240301_010000", False)]


def test_no_committed_run_raises(spark):
    m = markers(spark, [("f", D1, None, "_LATEST", "20240301_010000", T)])
    with pytest.raises(R.NoCommittedRun):
        R.latest_valid_snapshot(m)


def test_run_identity_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 59, 900000, tzinfo=dt.timezone.utc),)], "ts timestamp")
        r = df.select(R.run_identity(F.col("ts")).alias("x")).first().x
        assert (r.run_date, r.run_id) == (D1, "20240301_235959")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


LOG_SCHEMA = "feed string, ingestion_date date, run_id string, page int, attempt int, status int, body binary"


def page(run, n, attempt, status, body):
    return ("f", D1, run, n, attempt, status, bytearray(body))


def test_run_id_time_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("20240301_235959",), ("20240301_246000",), ("bad",)], "run_id string")
        got = [r.t for r in df.select(F.unix_micros(R.run_id_time(F.col("run_id"))).alias("t")).collect()]
        expected = int(dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert got == [expected, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
