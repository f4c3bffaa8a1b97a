"""Jobs that go on after a failure or run again, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tapline.sources.tables import VersionedTable

DAY = dt.date(2024, 3, 1)
PAGES = "feed string, ingestion_date date, run_id string, page int, attempt int, status int, per_page int, fetched_at timestamp, landed_at timestamp, body binary"
REGISTRY = "feed string, api_url string, per_page int, expected_min long, allow_multiple_runs boolean, retention_days int, created_at timestamp"
REQUESTS = "request_id long, feed string, ingestion_date date, requested_at timestamp, requested_by string, allow_rerun boolean"


def failing(spark, n: int = 20):
    """Rows whose write fails in one of its tasks."""
    return spark.range(0, n, 1, 4).withColumn("id", F.when(F.col("id") == n - 1, F.raise_error("stopped for the test")).otherwise(F.col("id")).cast("long"))


@pytest.mark.parametrize("version", [None, 2])
def test_a_table_takes_writes_after_a_failed_one(spark, scratch, version):
    """``version`` is named by streams, which write each batch under its own number."""
    table = VersionedTable(spark, f"{scratch}/table")
    table.write(spark.range(3))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            table.write(failing(spark), version)
        assert table.versions() == [1] and table.read().count() == 3
    table.write(spark.range(5), version)
    assert table.versions() == [1, 2] and table.read().count() == 5
    with pytest.raises(ValueError, match="written already"):
        table.write(spark.range(6), 2)
    table.write(spark.range(7))
    assert table.versions() == [1, 2, 3] and table.read().count() == 7


def records(*ids: int) -> bytes:
    return ("[" + ",".join(f'{{"id":"{n}"}}' for n in ids) + "]").encode()


def log(spark, attempts: list[tuple[int, int, bytes]]):
    at = dt.datetime(2024, 3, 1)
    rows = [("f", DAY, "20240301_000000", page, attempt, 200, 2, at, at, bytearray(body)) for page, attempt, body in attempts]
    return spark.createDataFrame(rows, PAGES)


def registry(spark, *feeds: str, least: int = 1):
    return spark.createDataFrame([(f, "u", 2, least, False, None, dt.datetime(2024, 1, 1)) for f in feeds or ("f",)], REGISTRY)


class Endpoint:
    """Answers page requests from lists of records, and notes every run that asks."""

    def __init__(self, pages: dict[str, int]):
        self.pages, self.asked, self.requests = pages, [], 0

    def __call__(self, requests):
        spark, rows = requests.sparkSession, requests.collect()
        self.asked += sorted({r.run_id for r in rows} - set(self.asked))
        self.requests += len(rows)
        answers = [(r.feed, r.ingestion_date, r.run_id, r.page, r.attempt, 200, bytearray(records(r.page) if r.page <= self.pages[r.feed] else b"[]")) for r in rows]
        return spark.createDataFrame(answers, "feed string, ingestion_date date, run_id string, page int, attempt int, status int, body binary")


def fetch_requests(spark, *feeds: str):
    at = dt.datetime(2024, 3, 2)
    return spark.createDataFrame([(n, f, DAY, at, "manual", None) for n, f in enumerate(feeds)], REQUESTS)


def outcomes(rows) -> dict:
    return {r.request_id: (r.outcome, r.total_pages) for r in rows.collect()}
