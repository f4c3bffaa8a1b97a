"""Fetch, upkeep, latency and venue queries against plain Python versions."""

from __future__ import annotations

import datetime
import json
import math
from collections import Counter, defaultdict

import pytest

from tapline import entrypoints as E


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def fetched_totals(rows):
    """Pages and records of one run as the paged source reads it; None when it fails."""
    log = defaultdict(dict)
    for r in rows:
        log[r.page][r.attempt] = (r.status, bytes(r.body or b""))
    pages = records = 0
    while True:
        answers = log.get(pages + 1)
        if answers is None:
            return pages, records
        tried = [answers.get(a, answers[max(answers)]) for a in (1, 2, 3)]
        body = next((b for status, b in tried if status == 200), None)
        try:
            value = json.loads(body.decode("utf-8")) if body is not None else None
        except ValueError:
            return None
        if not isinstance(value, list):
            return None
        if not value:
            return pages, records
        pages, records = pages + 1, records + len(value)


@pytest.mark.parametrize("tables", ["sf0001", "sf001"])
def test_requests_are_worked_through_in_order(spark, request, tables, scratch):
    root = request.getfixturevalue(tables)
    runs = defaultdict(lambda: defaultdict(list))
    for r in table(spark, root, "feed_pages"):
        runs[r.feed, r.ingestion_date][r.run_id].append(r)
    feeds = {r.feed: r for r in table(spark, root, "feed_registry")}
    wanted, done, fetches = {}, set(), Counter()
    for q in sorted(table(spark, root, "fetch_requests"), key=lambda q: (q.requested_at, q.request_id)):
        day = (q.feed, q.ingestion_date)
        if q.ingestion_date is None or q.feed not in feeds:
            wanted[q.request_id] = ("reject", None, None)
            continue
        feed = feeds[q.feed]
        again = q.allow_rerun if q.allow_rerun is not None else feed.allow_multiple_runs
        if day in done and not again:
            wanted[q.request_id] = ("skip", None, None)
            continue
        ids = sorted(runs[day])
        totals = fetched_totals(runs[day][ids[min(fetches[day], len(ids) - 1)]]) if ids else (0, 0)
        fetches[day] += 1
        if totals and totals[1] > 0 and totals[1] >= feed.expected_min:
            done.add(day)
            wanted[q.request_id] = ("commit", *totals)
        else:
            wanted[q.request_id] = ("fail", None, None)
    got = E.fetch_requested_days(spark, root, scratch).collect()
    assert {r.request_id: (r.outcome, r.total_pages, r.total_records) for r in got} == wanted
    assert len(got) == len(wanted)
    commits = [w for w in wanted.values() if w[0] == "commit"]
    assert spark.read.parquet(f"{scratch}/manifest").count() == len(commits)
    assert spark.read.parquet(f"{scratch}/pages").count() >= sum(w[1] for w in commits)


def test_upkeep_recovers_then_expires(spark, sf001, scratch):
    decisions = {(r.feed, r.ingestion_date): r for r in E.recover_interrupted_runs(spark, sf001).collect() if r.action == "commit"}
    runs = {(r.feed, r.ingestion_date, r.run_id): [r.has_pages, r.committed, r.pointed] for r in E.run_catalog(spark, sf001).collect()}
    for (feed, day), r in decisions.items():
        for key, flags in runs.items():
            if key[:2] == (feed, day):
                flags[2] = key[2] == r.run_id
        runs[feed, day, r.run_id][1] = True
    expired = {(r.feed, r.ingestion_date, r.run_id) for r in E.retention_sweep(spark, sf001, "2024-04-10").collect()}
    wanted = {k: v for k, v in runs.items() if k not in expired and any(v)}
    assert expired and wanted
    got = E.landing_upkeep(spark, sf001, "2024-04-10", scratch).collect()
    assert {(r.feed, r.ingestion_date, r.run_id): [r.has_pages, r.committed, r.pointed] for r in got} == wanted


def test_request_latency(spark, sf001):
    key = lambda r: (r.feed, r.ingestion_date, r.run_id, r.page, r.attempt)
    asked = {key(r): r.requested_at for r in table(spark, sf001, "request_log")}
    answered = {key(r): r.fetched_at for r in table(spark, sf001, "feed_pages")}
    days = defaultdict(set)
    for k in asked.keys() | answered.keys():
        days[k[:2]].add(k)
    got = {(r.feed, r.ingestion_date): r for r in E.request_latency(spark, sf001).collect()}
    assert got.keys() == days.keys()
    for day, keys in days.items():
        r, spans = got[day], sorted((answered[k] - asked[k]).total_seconds() for k in keys if asked.get(k) and answered.get(k))
        assert (r.n_requests, r.n_responses) == (len(keys & asked.keys()), len(keys & answered.keys()))
        assert (r.n_lost, r.n_unlogged) == (len(keys - answered.keys()), len(keys - asked.keys()))
        place = lambda p: spans[math.ceil(p * len(spans)) - 1] if spans else None
        assert [r.median_seconds, r.p99_seconds, r.max_seconds] == [pytest.approx(place(p)) if spans else None for p in (0.5, 0.99, 1)]


def test_one_row_for_each_id_of_all_feeds(spark, sf001):
    kept, lost = E.feed_id_conflicts_resolution(spark, sf001).collect(), E.feed_id_conflicts_lost(spark, sf001).collect()
    ids = Counter(r.id for r in kept if r.id is not None)
    assert lost and max(ids.values()) == 1
    n = Counter(r.id for r in lost)
    assert all(r.n_feeds == (1 if r.id is None else 1 + n[r.id]) for r in kept)


def test_ids_of_one_venue_are_linked(spark):
    from tapline.operators.venues import link_venues

    nan = float("nan")
    rows = [  # made up for the test
        ("a", "Old Oak", "10", 1.0, 2.0), ("b", "other", "11", 1.0, 2.0), ("c", "OTHER!", "11", None, 2.0), ("d", "o-t her", "12", nan, nan),
        ("e", "x", "13", nan, nan), ("f", "!", "14", None, None), ("g", "?", "14", None, None), ("h", "y", "", 0.0, 5.0), ("i", "y", "", -0.0, 5.0)]
    got = link_venues(spark.createDataFrame(rows, "id string, name string, postal_code string, latitude double, longitude double")).collect()
    assert {r.id: (r.venue_id, r.n_ids) for r in got} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1), "g": ("g", 1), "h": ("h", 2), "i": ("h", 2)}
