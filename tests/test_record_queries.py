"""Record-level, history and approximate queries against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import bruteforce as B
import pytest

from tapline import entrypoints as E


@pytest.fixture(scope="module")
def root(odd):
    return odd


def rows(df, cols):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v

    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_latest_snapshot_records(spark, root):
    want = Counter(B.scan(root, B.latest_runs(root)))
    cols = ["feed", "ingestion_date", "run_id", "page", "pos"] + B.FIELDS
    assert rows(E.latest_snapshot_records(spark, root), cols) == want


def test_field_completeness(spark, root):
    recs = B.records(root, B.latest_runs(root))
    want = Counter()
    per_feed = defaultdict(list)
    for r in recs:
        per_feed[r["feed"]].append(r)
    for feed, rs in per_feed.items():
        for f in B.FIELDS:
            n_null = sum(r[f] is None for r in rs)
            n_blank = sum(r[f] is not None and r[f].strip(" \t\r\n\xa0") == "" for r in rs)
            want[(feed, f, len(rs), n_null, n_blank, round((len(rs) - n_null - n_blank) / len(rs), 9))] += 1
    got = rows(E.field_completeness(spark, root), ["feed", "field", "total", "n_null", "n_blank", "filled_ratio"])
    assert got == want


def test_city_variants(spark, root):
    recs = B.records(root, B.latest_runs(root))
    spellings = defaultdict(set)
    for r in recs:
        if r["city"] is None:
            continue
        s = B.batch_row(r)
        spellings[(s["country"], s["state"], s["city"])].add(r["city"])
    want = Counter(
        (k[0], k[1], k[2], len(v), tuple(sorted(v))) for k, v in spellings.items() if len(v) >= 2
    )
    got = rows(E.city_variants(spark, root), ["country", "state", "city", "n_variants", "variants"])
    assert got == want


def test_encoding_quarantine_and_outliers(spark, root):
    recs = [dict(zip(["feed", "ingestion_date", "run_id", "page", "pos"] + B.FIELDS, r)) for r in B.scan(root)]
    want_bad, want_coord = Counter(), Counter()
    for r in recs:
        s = B.batch_row(r)
        bad = tuple(c for c in ["name", "address", "country", "city", "state"] if s[c] is not None and "�" in s[c])
        key = (r["feed"], r["ingestion_date"], r["run_id"], r["page"], r["pos"])
        if bad:
            want_bad[key + (r["id"], bad)] += 1

        def issue(raw, bound):
            if raw is None:
                return None
            v = B.coordinate(raw)
            if v is None:
                return "unparseable"
            if math.isnan(v) or math.isinf(v):
                return "not_finite"
            return "out_of_range" if abs(v) > bound else None

        li, lo = issue(r["latitude"], 90), issue(r["longitude"], 180)
        if li or lo:
            want_coord[key + (r["latitude"], r["longitude"], li, lo)] += 1
    k = ["feed", "ingestion_date", "run_id", "page", "pos"]
    assert rows(E.encoding_quarantine(spark, root), k + ["id", "bad_fields"]) == want_bad
    got = rows(E.coordinate_outliers(spark, root), k + ["latitude_raw", "longitude_raw", "latitude_issue", "longitude_issue"])
    assert got == want_coord


def _history(root):
    sel = B.selected_runs(root)
    runs = {(f, d, r) for (f, d), r in sel.items()}
    hashes = defaultdict(dict)
    for r in B.records(root, runs):
        if r["id"] is None:
            continue
        h = B.batch_row(r)["hash_merge"]
        key = (r["feed"], r["ingestion_date"])
        hashes[key][r["id"]] = max(h, hashes[key].get(r["id"], h))
    days = defaultdict(list)
    for f, d in sel:
        days[f].append(d)
    return {f: sorted(ds) for f, ds in days.items()}, hashes


def test_snapshot_diff_and_counts(spark, root):
    days, hashes = _history(root)
    diff, counts = Counter(), Counter()
    for feed, ds in days.items():
        for prev, cur in zip(ds, ds[1:]):
            a, b = hashes.get((feed, prev), {}), hashes.get((feed, cur), {})
            n = Counter()
            for i in set(a) | set(b):
                if i not in a:
                    c = "added"
                elif i not in b:
                    c = "removed"
                elif a[i] != b[i]:
                    c = "changed"
                else:
                    n["unchanged"] += 1
                    continue
                n[c] += 1
                diff[(feed, cur, i, c, prev)] += 1
            counts[(feed, cur, n["added"], n["removed"], n["changed"], n["unchanged"])] += 1
    assert rows(E.snapshot_diff(spark, root), ["feed", "ingestion_date", "id", "change", "prev_date"]) == diff
    got = rows(E.daily_change_counts(spark, root), ["feed", "ingestion_date", "n_added", "n_removed", "n_changed", "n_unchanged"])
    assert got == counts


def test_change_history(spark, root):
    days, hashes = _history(root)
    want = Counter()
    for feed, ds in days.items():
        ids = {i for d in ds for i in hashes.get((feed, d), {})}
        for i in ids:
            start = None
            for n, d in enumerate(ds):
                h = hashes.get((feed, d), {}).get(i)
                prev_h = hashes.get((feed, ds[n - 1]), {}).get(i) if n else None
                if h is not None and (start is None or h != prev_h):
                    if start is not None:
                        want[(feed, i, start[0], start[1], d, False)] += 1
                    start = (d, h)
                elif h is None and start is not None:
                    want[(feed, i, start[0], start[1], d, False)] += 1
                    start = None
            if start is not None:
                want[(feed, i, start[0], start[1], None, True)] += 1
    got = rows(E.change_history(spark, root), ["feed", "id", "valid_from", "hash_merge", "valid_to", "is_current"])
    assert got == want


def test_schema_drift_law_and_counts(spark, root):
    got = E.schema_drift(spark, root).collect()
    for r in got:
        assert r.n_string + r.n_number + r.n_null + r.n_other == r.n_present
    # Present counts of the sixteen fields: records whose value is not an
    # absent key. A NULL JSON value is present, so compare with the raw pages.
    present = Counter()
    n_objects = Counter()
    best = {}
    committed = {(m["feed"], m["ingestion_date"], m["run_id"]) for m in B.table(root, "run_markers")
                 if m["run_id"] is not None and m["file_name"] == "_SUCCESS"}
    for p in B.table(root, "feed_pages"):
        key = (p["feed"], p["ingestion_date"], p["run_id"], p["page"])
        if key[:3] in committed and p["status"] == 200 and (key not in best or p["attempt"] > best[key]["attempt"]):
            best[key] = p
    per_run = defaultdict(dict)
    for key, p in best.items():
        per_run[key[:3]][key[3]] = B.classify(200, p["body"])
    for run, pages in per_run.items():
        ends = [n for n, (k, _) in pages.items() if k == "end"]
        end = min(ends) if ends else None
        for n, (kind, value) in pages.items():
            if kind != "data" or (end is not None and n >= end):
                continue
            for element in value:
                if isinstance(element, dict):
                    n_objects[run[0]] += 1
                    for k in element:
                        present[(run[0], k)] += 1
    by_key = {(r.feed, r.field): (r.n_present, r.n_objects) for r in got}
    for (feed, field), n in present.items():
        assert by_key[(feed, field)] == (n, n_objects[feed])
    assert any(r.field == "tags" and not r.expected for r in got)


def test_quality_trend_and_volume(spark, root):
    sel = B.selected_runs(root)
    runs = {(f, d, r) for (f, d), r in sel.items()}
    per_run = defaultdict(list)
    for r in B.records(root, runs):
        per_run[(r["feed"], r["ingestion_date"], r["run_id"])].append(B.batch_row(r))
    want = Counter()
    for run in runs:
        rs = per_run.get(run, [])
        t = len(rs)

        def ratio(flag):
            return round(sum(not x[flag] for x in rs) / t, 9) if t else 0.0

        want[run + (t, ratio("has_geolocation"), ratio("has_address"), ratio("has_website"), ratio("has_proper_encoding"))] += 1
    cols = ["feed", "ingestion_date", "run_id", "total", "no_geolocation_ratio", "no_address_ratio",
            "no_website_ratio", "bad_encoding_ratio"]
    assert rows(E.quality_trend(spark, root), cols) == want
    vol = {(r.feed, r.ingestion_date): r for r in E.feed_volume_trend(spark, root).collect()}
    for (f, d, run) in runs:
        assert vol[(f, d)].n_records == len(per_run.get((f, d, run), []))


def test_approximations_within_bounds(spark, root):
    exact = defaultdict(set)
    for r in B.scan(root):
        if r[5] is not None:
            exact[(r[0], r[1])].add(r[5])
    for r in E.approx_distinct_ids(spark, root).collect():
        n = len(exact.get((r.feed, r.ingestion_date), set()))
        assert abs(r.est_ids - n) <= 0.05 * n
    est = {tuple(x[:4]): x.brewery_count_est for x in E.approx_count_by_location(spark, root).collect()}
    ex = {tuple(x[:4]): x.brewery_count for x in E.count_by_location(spark, root).collect()}
    assert est.keys() == ex.keys()
    assert all(abs(est[k] - ex[k]) <= 0.05 * ex[k] for k in ex)
    q = E.approx_page_size_quantiles(spark, root).collect()
    prof = [p for p in E.page_profile(spark, root).collect() if p.kind == "data"]
    for r in q:
        sizes = sorted(p.body_bytes for p in prof if p.feed == r.feed)
        assert r.n_pages == len(sizes)
        for target, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in sizes
            assert sum(s <= v for s in sizes) >= math.floor((target - 0.01) * len(sizes))
            assert sum(s < v for s in sizes) <= math.ceil((target + 0.01) * len(sizes))


def test_trusted_type_counts_and_gates(spark, root):
    latest = B.latest_runs(root)
    groups = defaultdict(set)
    per_feed = defaultdict(list)
    for r in B.records(root, latest):
        s = B.batch_row(r)
        per_feed[r["feed"]].append(s)
        if s["has_proper_encoding"] and s["has_address"]:
            g = groups[(s["country"], s["state"], s["city"], s["brewery_type"])]
            if s["id"] is not None:
                g.add(s["id"])
    want = Counter(k + (len(v),) for k, v in groups.items())
    got = rows(E.trusted_type_counts(spark, root), ["country", "state", "city", "brewery_type", "brewery_count"])
    assert got == want
    report = {(r.feed, r.check_name): r for r in E.silver_gate_report(spark, root).collect()}
    for feed, rs in per_feed.items():
        ids = Counter(x["id"] for x in rs)
        assert report[(feed, "unique_id")].invalid == sum(1 for c in ids.values() if c >= 2)
        assert report[(feed, "non_empty")].total == len(rs)
    dup = rows(E.check_unique_key(spark, root), ["feed", "id", "occurrences"])
    want_dup = Counter()
    for feed, rs in per_feed.items():
        for i, c in Counter(x["id"] for x in rs).items():
            if c >= 2:
                want_dup[(feed, i, c)] += 1
    assert dup == want_dup


def test_approx_top_cities_bounds(spark, root):
    groups = defaultdict(set)
    for r in B.records(root, B.latest_runs(root)):
        s = B.batch_row(r)
        if s["city"] is not None and s["id"] is not None:
            groups[(s["country"], s["city"])].add(s["id"])
        elif s["city"] is not None:
            groups.setdefault((s["country"], s["city"]), set())
    exact = {k: len(v) for k, v in groups.items()}
    got = E.approx_top_cities(spark, root).collect()
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        n = exact[(r.country, r.city)]
        assert abs(r.est_ids - n) <= 0.02 * n
        assert n >= 0.98 * twentieth
    assert [r.est_ids for r in got] == sorted((r.est_ids for r in got), reverse=True)


def test_strict_batch_equals_default_on_clean_records(spark, root):
    from pyspark.sql import functions as F

    from tapline.functions.clean import round_coordinate
    from tapline.plans.batch import build_batch

    records = E.latest_snapshot_records(spark, root)
    clean = F.lit(True)
    for c in B.FIELDS:
        clean = clean & (F.col(c).isNull() | (F.trim(F.col(c)) != ""))
    for c, bound in [("latitude", 90.0), ("longitude", 180.0)]:
        v = round_coordinate(F.col(c))
        clean = clean & (v.isNull() | (~F.isnan(v) & (F.abs(v) <= bound)))
    # A record whose address parts are all NULL has no blank, but the strict
    # rules make its address NULL (has_address false) where the default makes
    # it '' (true); the two rules differ there by design, so it is left out.
    some_address = F.coalesce("address_1", "street", "address_2", "address_3").isNotNull()
    raw = records.where(clean & some_address)
    key = ["feed", "ingestion_date", "run_id", "page", "pos"]
    as_of = F.lit("2024-04-01").cast("timestamp")
    default = build_batch(raw, as_of, leading=key)
    strict = build_batch(raw, as_of, strict=True, leading=key)
    cols = [c for c in default.columns if c != "hash_merge"]

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert raw.count() > 0
    assert Counter(norm(r) for r in strict.select(*cols).collect()) == Counter(norm(r) for r in default.select(*cols).collect())
    assert strict.where(F.length("hash_merge") != 64).count() == 0
