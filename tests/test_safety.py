"""Late pages, table folders, strict payloads and value rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tapline import entrypoints as E
from tapline.functions import clean
from tapline.functions.payload import with_payload
from tapline.operators.aggregate import distinct_estimate
from tapline.operators.runs import marker_payload
from tapline.schemas import DIMENSION_COLUMNS
from tapline.sources.records import explode_records, scan_runs

DAY = dt.date(2024, 3, 1)
PAGES = "feed string, ingestion_date date, run_id string, page int, attempt int, status int, per_page int, fetched_at timestamp, landed_at timestamp, body binary"
REGISTRY = "feed string, api_url string, per_page int, expected_min long, allow_multiple_runs boolean, retention_days int, created_at timestamp"


def fetch_log(spark, bodies: dict[int, bytes], run: str = "20240301_000000"):
    at = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([("f", DAY, run, page, 1, 200, 2, at, at, bytearray(b)) for page, b in bodies.items()], PAGES)


def registry(spark):
    return spark.createDataFrame([("f", "u", 2, 1, False, None, dt.datetime(2024, 1, 1))], REGISTRY)


@pytest.mark.parametrize("body, kind", [
    (b"[]", "end"), (b" [1] ", "data"), (b"[]]", "invalid"), (b"[1]] x", "invalid"), (b"[1],2", "invalid"), (b"", "invalid"), (b"{}", "invalid"),
])
def test_a_page_is_one_json_value(spark, body, kind):
    assert with_payload(fetch_log(spark, {1: body})).first().kind == kind


def test_numbers_read_back_as_written(spark):
    """Both ways to read records; texts that look like fields stay as they are."""
    tricky = r'a \"name\": 5, \\'
    body = '[{"id":7,"latitude" : -1.50 ,"longitude":1e5,"phone":"12","name":"' + tricky + '","city":": 1,","x":2,"street":0,"state":null}]'
    pages = fetch_log(spark, {1: body.encode(), 2: b'[{"id":01}]', 3: b'[{"id":1.}]', 4: b'[{"id":1,"name":"\xff"}]', 5: b"[]"})
    for rows in (scan_runs(pages, pages), explode_records(pages.where("page <> 4"))):  # the latter is for pages known to be valid
        got = rows.select("page", "id", "latitude", "longitude", "phone", "name", "city", "street", "state").collect()
        assert [tuple(r) for r in got] == [(1, "7", "-1.50", "1e5", "12", 'a "name": 5, \\', ": 1,", "0", None)]


def test_a_record_has_its_columns_in_table_order():
    assert DIMENSION_COLUMNS == [
        "id", "name", "brewery_type", "address", "postal_code", "city", "state", "country", "latitude", "longitude", "phone", "website_url",
        "has_proper_encoding", "has_geolocation", "has_address", "has_website", "ingestion_timestamp", "hash_merge"]


def test_markers_are_one_json_value(spark):
    rows = spark.createDataFrame([('{"run_id":"a"}',), ('{"run_id":"a"} junk',), ("[1]",)], "c string")
    assert [r[0] for r in rows.select(marker_payload(F.col("c"))["run_id"]).collect()] == ["a", None, None]


def test_signed_nan_is_a_number(spark):
    rows = spark.createDataFrame([("-nan",), ("+NAN",), ("NaN",), ("-Infinity",), ("n/a",), ("1.5",)], "c string")
    got = [r[0] for r in rows.select(clean.round_coordinate(F.col("c"))).collect()]
    assert all(math.isnan(v) for v in got[:3]) and got[3:] == [-math.inf, None, 1.5]


def test_title_case_maps_letter_by_letter(spark):
    texts = {"ΑΣ": "Ασ", "ßa": "ßa", "xİ": "Xi", " new  york": "New  York", "winston-SALEM": "Winston-salem", "éa ﬀb": "Éa ﬀb"}
    rows = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r[0] for r in rows.select(clean.title_case(F.col("c"))).collect()] == list(texts.values())


def test_estimates_count_the_empty_text(spark):
    rows = spark.createDataFrame([("",), (None,), ("",)], "id string")
    assert rows.agg(distinct_estimate("id", 14)).first()[0] == 1


def test_a_second_bootstrap_changes_nothing(spark, sf0001, odd, scratch):
    first = E.bootstrap_dimension(spark, sf0001, scratch + "/a", "safe_silver.venue_dim").count()
    assert E.bootstrap_dimension(spark, odd, scratch + "/b", "safe_silver.venue_dim").count() == first
    assert E.table_scan(spark, odd, scratch + "/c", "safe_silver.venue_dim").count() == first


@pytest.mark.parametrize("bootstrap, holder, source, column", [
    (E.bootstrap_dimension, E.L, "venue_dim", "id"), (E.bootstrap_aggregate, E, "count_by_location", "city")])
def test_a_failed_load_is_made_up_for(spark, sf0001, scratch, monkeypatch, bootstrap, holder, source, column):
    name, rows = f"failed_{source}.loaded", getattr(holder, source)
    with monkeypatch.context() as patch:
        patch.setattr(holder, source, lambda *a: rows(*a).withColumn(column, F.raise_error(F.lit("lost")).cast("string")))
        with pytest.raises(Exception, match="lost"):
            bootstrap(spark, sf0001, scratch + "/a", name)
    assert bootstrap(spark, sf0001, scratch + "/a", name).count() == rows(spark, sf0001).count() > 0
    assert [t.name for t in spark.catalog.listTables(f"failed_{source}") if not t.isTemporary] == ["loaded"]
