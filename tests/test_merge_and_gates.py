"""Merge rules, ordered merge steps against a step-by-step merge, and gates."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.operators import merge as M
from tapline.operators import quality as Q
from tapline.schemas import DIMENSION_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def dim_row(id_, hash_, name="x", ts=T0, state="S"):
    return (id_, name, "micro", "addr", "1", "City", state, "C", 1.0, 2.0, "1", "u",
            True, True, True, True, ts, hash_)


def frame(spark, rows):
    return spark.createDataFrame(rows, DIMENSION_SCHEMA)


def as_set(df):
    rows = [(r.id, r.name, r.hash_merge, r.ingestion_timestamp, r.state) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_actions(spark):
    target = frame(spark, [dim_row("a", "h1"), dim_row("b", "h2"), dim_row("c", None), dim_row(None, "n")])
    later = T0 + dt.timedelta(days=1)
    source = frame(spark, [dim_row("a", "h1", "new", later), dim_row("b", "h9", "moved", later, state="T"),
                           dim_row("c", "h3", "y", later), dim_row("d", "h4", "n", later), dim_row(None, "z", "q", later)])
    out = {(r.id, r.action, r.name) for r in M.merge_actions(target, source).collect()}
    assert out == {("a", "unchanged", "x"), ("b", "update", "moved"), ("c", "unchanged", "x"),
                   ("d", "insert", "n"), (None, "retained", "x"), (None, "insert", "q")}
    strict = {(r.id, r.action) for r in M.merge_actions(target, source, strict=True).collect()}
    assert ("c", "update") in strict and (None, "insert") not in strict


def test_large_source_path_gives_same_rows(spark, monkeypatch):
    target = frame(spark, [dim_row("a", "h1"), dim_row("b", "h2")])
    source = frame(spark, [dim_row("a", "h5", "n"), dim_row("e", "h6")])
    small = as_set(M.upsert(target, source))
    large = as_set(M.upsert(target, source, broadcast_limit=0))
    assert small == large
    monkeypatch.setattr(M, "BROADCAST_BYTES", 0)
    merged = M.upsert(target, source)
    assert as_set(merged) == small and "BroadcastHashJoin LeftOuter" not in merged._jdf.queryExecution().toString()


def test_field_becoming_null_is_null(spark):
    target = frame(spark, [dim_row("a", "h1")])
    src_row = list(dim_row("a", "h2"))
    src_row[10] = None
    out = M.upsert(target, frame(spark, [tuple(src_row)])).first()
    assert out.phone is None


def test_rerun_adds_only_null_id_rows(spark):
    target = frame(spark, [dim_row("a", "h1")])
    source = frame(spark, [dim_row("a", "h2"), dim_row(None, "h3")])
    once = M.upsert(target, source)
    twice = M.upsert(once, source)
    assert twice.count() == once.count() + 1
    assert twice.where(F.col("id").isNotNull()).subtract(once.where(F.col("id").isNotNull())).count() == 0


def test_repeated_source_id_fails(spark):
    source = frame(spark, [dim_row("a", "h1"), dim_row("a", "h2")])
    with pytest.raises(M.DuplicateSourceKey):
        M.upsert(frame(spark, [dim_row("z", "h")]), source)


def sequential(spark, target, steps):
    current = target
    for s in sorted({r.step for r in steps.select("step").collect()}):
        current = M.upsert(current, steps.where(F.col("step") == s).drop("step"), check_source=False)
    return current


ids = st.sampled_from(["a", "b", "c", None])
hashes = st.sampled_from(["h1", "h2", None])


def flagged(spark, n, n_false, flag="has_geolocation"):
    rows = [("f", str(i), i >= n_false) for i in range(n)]
    df = spark.createDataFrame(rows, f"feed string, id string, {flag} boolean")
    for other in ["has_geolocation", "has_address", "has_website", "has_proper_encoding"]:
        if other != flag:
            df = df.withColumn(other, F.lit(True))
    return df


def report(spark, batch):
    return {r.check_name: r for r in Q.silver_gate_report(batch, spark.createDataFrame([("f",)], "feed string")).collect()}


def test_ratio_equal_to_tolerance_passes(spark):
    assert report(spark, flagged(spark, 100, 40))["has_geolocation"].passed is True
    assert report(spark, flagged(spark, 100, 41))["has_geolocation"].passed is False


def test_empty_batch(spark):
    r = report(spark, flagged(spark, 0, 0))
    assert r["non_empty"].passed is False and r["has_geolocation"].passed is True
    assert r["has_geolocation"].ratio == 0.0


def test_null_ids_repeat(spark):
    df = flagged(spark, 3, 0).withColumn("id", F.when(F.col("id") != "0", F.lit(None)).otherwise(F.col("id")))
    assert report(spark, df)["unique_id"].invalid == 1


def test_gold_gates(spark):
    agg = spark.createDataFrame(
        [("C", "S", None, "micro", 0), ("C", None, "X", "micro", 2)],
        "country string, state string, city string, brewery_type string, brewery_count bigint",
    )
    r = {x.check_name: x for x in Q.gold_gate_report(agg).collect()}
    assert r["positive_count"].invalid == 1 and r["positive_count"].passed is False
    assert r["null_keys"].invalid == 1 and r["null_keys"].severity == "warn"
    with pytest.raises(Q.GateFailed):
        Q.enforce(Q.gold_gate_report(agg))
    only_city = agg.where(F.col("state").isNotNull()).withColumn("brewery_count", F.lit(1))
    assert {x.check_name: x for x in Q.gold_gate_report(only_city).collect()}["null_keys"].passed is True


def test_has_changes(spark):
    target = frame(spark, [dim_row("a", "h1"), dim_row("b", None)])
    assert M.has_changes(target, frame(spark, [dim_row("a", "h1")])) is False
    assert M.has_changes(target, frame(spark, [dim_row("a", "h2")])) is True
    assert M.has_changes(target, frame(spark, [dim_row("b", "h2")])) is False
    assert M.has_changes(target, frame(spark, [dim_row("c", "h2")])) is True
    assert M.has_changes(target, frame(spark, [dim_row(None, "h2")])) is True
    assert M.has_changes(target, frame(spark, [dim_row(None, "h2")]), strict=True) is False
    assert M.has_changes(target, frame(spark, [dim_row("b", "h2")]), strict=True) is True
