"""The record scan and the curate batch against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter

import bruteforce as B
import pytest
from pyspark.sql import functions as F

from tapline import entrypoints as E
from tapline.operators.profile import coordinate_issue
from tapline.schemas import PAGE_KEY, SOURCE_FIELDS
from tapline.sources.records import explode_records


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_pages_scan_matches_python(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    got = _rows(E.json_pages_scan(spark, root), PAGE_KEY + ["pos"] + SOURCE_FIELDS)
    want = Counter(B.scan(root))
    assert got == want


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batch_rows_match_python(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    cols = [
        "id", "name", "brewery_type", "address", "postal_code", "city", "state", "country",
        "latitude", "longitude", "phone", "website_url", "has_proper_encoding", "has_geolocation",
        "has_address", "has_website", "hash_merge",
    ]
    records = E.json_pages_scan(spark, root)
    from tapline.plans.batch import build_batch

    batch = build_batch(records, F.lit(None), leading=PAGE_KEY + ["pos"])
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in batch.select(*cols).collect())
    want = Counter()
    for rec in B.scan(root):
        d = dict(zip(PAGE_KEY + ["pos"] + SOURCE_FIELDS, rec))
        out = B.batch_row(d)
        want[tuple(_norm(out[c]) for c in cols)] += 1
    assert got == want


def test_standardize_keeps_row_count_and_rules_are_idempotent(spark, odd):
    std = E.standardize(spark, odd)
    assert std.count() == E.json_pages_scan(spark, odd).count()
    from tapline.functions import clean

    again = std.select(
        (clean.trim_text(F.col("name")).eqNullSafe(F.col("name"))).alias("a"),
        (clean.title_case(F.col("city")).eqNullSafe(F.col("city"))).alias("b"),
        (clean.title_case(F.col("country")).eqNullSafe(F.col("country"))).alias("c"),
        (clean.normalize_phone(F.col("phone")).eqNullSafe(F.col("phone"))).alias("d"),
        (clean.round_coordinate(F.col("latitude").cast("string")).eqNullSafe(F.col("latitude"))
         | F.isnan("latitude")).alias("e"),
    )
    bad = again.where(~(F.col("a") & F.col("b") & F.col("c") & F.col("d") & F.col("e")))
    assert bad.count() == 0


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filter_on_record_fields_decodes_each_element_once(spark):
    # One page with two records, made up for this test.
    body = b'[{"id": "a", "city": "X", "latitude": "1"}, {"id": "b", "city": null, "latitude": "2"}]'
    pages = spark.createDataFrame([("f", "r", 1, bytearray(body))], "feed string, run_id string, page int, body binary")
    records = explode_records(pages, ["feed", "run_id", "page"])
    found = records.where((F.upper("city") == "X") & (F.length("latitude") == 1) & F.col("id").isNotNull())
    assert [(r["pos"], r["id"]) for r in found.collect()] == [(1, "a")]
    assert _plan(found).count("StructField(website_url,") == 1


def test_coordinate_issue_parses_each_text_once_for_a_filter(spark):
    texts = ["1.5", " 90 ", "90.1", "-91", "x", "", "NaN", "-Infinity", None]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").localCheckpoint()
    issues = rows.select("raw", coordinate_issue(F.col("raw"), 90.0).alias("issue"))
    assert [r["issue"] for r in issues.collect()] == [
        None, None, "out_of_range", "out_of_range", "unparseable", "unparseable", "not_finite", "not_finite", None]
    # Once to filter and once to return the issue.
    assert _plan(issues.where("issue is not null")).count("try_cast(") == 2
