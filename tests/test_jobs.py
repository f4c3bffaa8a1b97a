"""Jobs that write: rerun safety, compaction, failed gates and stream restarts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapline import entrypoints as E
from tapline.operators.quality import GateFailed
from tapline.sources import landing as L


def rows_of(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_ingest_rerun_commits_nothing_new(spark, sf0001, scratch):
    first = E.bronze_ingest(spark, sf0001, warehouse=scratch).count()
    landed = spark.read.parquet(f"{scratch}/pages").count()
    second = E.bronze_ingest(spark, sf0001, warehouse=scratch).count()
    assert first == second
    assert spark.read.parquet(f"{scratch}/pages").count() == landed


def test_curate_rerun_only_adds_null_ids_again(spark, sf0001, scratch):
    once = E.curate_silver(spark, sf0001, warehouse=scratch)
    keyed_once = rows_of(once.where(F.col("id").isNotNull()))
    nulls_once = once.where(F.col("id").isNull()).count()
    twice = E.curate_silver(spark, sf0001, warehouse=scratch)
    assert rows_of(twice.where(F.col("id").isNotNull())) == keyed_once
    assert twice.where(F.col("id").isNull()).count() >= nulls_once
    ids = twice.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1")
    assert ids.count() == 0


def test_catalog_tables_keep_rows_comment_and_properties(spark, sf001, scratch):
    dim = E.bootstrap_dimension(spark, sf001, warehouse=scratch + "/s", name="t_silver.venue_dim")
    assert rows_of(dim) == rows_of(L.venue_dim(spark, sf001))
    E.bootstrap_aggregate(spark, sf001, warehouse=scratch + "/g", name="t_gold.venue_counts")
    again = E.full_refresh(spark, sf001, warehouse=scratch + "/g", name="t_gold.venue_counts")
    assert rows_of(again) == rows_of(E.count_by_location(spark, sf001))
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES t_gold.venue_counts").collect()}
    assert props.get("layer") == "gold" and props.get("load") == "full refresh"
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED t_gold.venue_counts").collect()}
    assert info.get("Comment", "").startswith("Distinct trusted venues")


def test_scan_rejections_and_id_conflicts(spark, odd):
    import bruteforce as B

    committed = {(m["feed"], m["ingestion_date"], m["run_id"]) for m in B.table(odd, "run_markers")
                 if m["run_id"] is not None and m["file_name"] == "_SUCCESS"}
    best = {}
    for p in B.table(odd, "feed_pages"):
        key = (p["feed"], p["ingestion_date"], p["run_id"], p["page"])
        if key[:3] in committed and p["status"] == 200 and (key not in best or p["attempt"] > best[key]["attempt"]):
            best[key] = p
    want = Counter()
    for key, p in best.items():
        want[key[:3]] += B.classify(200, p["body"])[0] == "invalid"
    got = {tuple(r[:3]): r.rejected_pages for r in E.scan_rejections(spark, odd).collect()}
    assert got == dict(want)
    feeds_of = {}
    for rec in B.scan(odd, B.latest_runs(odd)):
        if rec[5] is not None:
            feeds_of.setdefault(rec[5], set()).add(rec[0])
    conflicts = {i: sorted(f) for i, f in feeds_of.items() if len(f) >= 2}
    assert {r.id: r.feeds for r in E.feed_id_conflicts(spark, odd).collect()} == conflicts


def _dim_key(r: dict) -> tuple:
    def n(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return tuple(n(r[c]) for c in ["id", "name", "address", "city", "state", "country", "latitude", "hash_merge"])


def test_curate_matches_python_gates_and_merge(spark, odd, scratch):
    import bruteforce as B

    out = E.curate_silver(spark, odd, as_of="2024-04-01 00:00:00", warehouse=scratch)
    per_feed = {}
    for rec in B.scan(odd, B.latest_runs(odd)):
        d = dict(zip(["feed", "ingestion_date", "run_id", "page", "pos"] + B.FIELDS, rec))
        per_feed.setdefault(rec[0], []).append(B.batch_row(d))
    source = [r for rows in per_feed.values() if B.batch_passes(rows) for r in rows]
    target = [r.asDict() for r in L.venue_dim(spark, odd).collect()]
    want = Counter(_dim_key(r) for r in B.merge(target, source))
    got = Counter(_dim_key(r.asDict()) for r in out.collect())
    assert got == want


def test_upsert_action_laws(spark, sf001):
    acts = Counter(r.action for r in E.upsert_actions(spark, sf001).collect())
    dim = L.venue_dim(spark, sf001)
    keyed = dim.where(F.col("id").isNotNull())
    assert keyed.groupBy("id").count().where("count > 1").count() == 0
    from tapline.operators import quality as Q

    batch = E.silver_batch(spark, sf001)
    repeated = Q.duplicate_keys(batch.select("feed", "id"), by=["feed"]).select("feed").distinct()
    n_source = batch.join(repeated, "feed", "left_anti").count()
    assert acts["insert"] + acts["update"] + acts["unchanged"] == n_source
    assert acts["update"] + acts["unchanged"] + acts["retained"] == dim.count()


def test_replay_matches_day_by_day_python(spark, odd):
    import datetime as dt

    import bruteforce as B

    def key(r: dict) -> tuple:
        ts = r["ingestion_timestamp"]
        if ts is not None and ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _dim_key(r) + (ts,)

    selected = B.selected_runs(odd)
    per_run = {}
    for rec in B.scan(odd, {(f, d, r) for (f, d), r in selected.items()}):
        d = dict(zip(["feed", "ingestion_date", "run_id", "page", "pos"] + B.FIELDS, rec))
        row = B.batch_row(d)
        row["ingestion_timestamp"] = dt.datetime.strptime(rec[2], "%Y%m%d_%H%M%S")
        per_run.setdefault(rec[:3], []).append(row)
    table = [r.asDict() for r in L.venue_dim(spark, odd).collect()]
    for day in sorted({d for _, d in selected}):
        source = []
        for (feed, d), run in selected.items():
            rows = per_run.get((feed, d, run), [])
            if d == day and B.batch_passes(rows):
                source += rows
        table = B.merge(table, source)
    got = Counter(key(r.asDict()) for r in E.replay_history(spark, odd).collect())
    assert got == Counter(key(r) for r in table)


def test_run_commit_rerun_appends_nothing(spark, sf0001, scratch):
    first = E.run_commit(spark, sf0001, warehouse=scratch).count()
    assert E.run_commit(spark, sf0001, warehouse=scratch).count() == first
    assert first == E.bronze_ingest(spark, sf0001, warehouse=scratch + "/b").count()


def test_named_table_follows_its_versions(spark, scratch):
    rows = spark.createDataFrame([("", "x"), ("b", "y")], "state string, id string")
    from tapline.sources.tables import VersionedTable, compact

    store = VersionedTable(
        spark, f"{scratch}/t", columns=["state", "id"], partition_copies={"part": "state"}, name="tapline_test.named", comment="a test", properties={"layer": "x"})
    store.write(rows)
    assert rows_of(spark.table("tapline_test.named")) == rows_of(rows)
    store.write(rows.limit(1))
    compact(store)
    assert len(store.versions()) == 3 and spark.table("tapline_test.named").count() == 1
    described = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED tapline_test.named").collect()}
    assert described["Comment"] == "a test" and "layer=x" in described["Table Properties"]
