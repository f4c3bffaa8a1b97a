"""Landing-zone queries against plain-Python versions over the odd tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import bruteforce as B

from tapline import entrypoints as E


def _attempts(root):
    seen = {}
    for p in B.table(root, "feed_pages"):
        seen[(p["feed"], p["ingestion_date"], p["run_id"], p["page"], p["attempt"])] = p
    return seen


def _reason(body: bytes):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        value = json.loads(text, parse_constant=B._reject_constant)
    except ValueError:
        return "not_json"
    return None if isinstance(value, list) else "not_array"


def _progress(root):
    """Per run: k, the kind at k, and the records below k."""
    pages = defaultdict(dict)
    for key, p in _attempts(root).items():
        run, page = key[:3], key[3]
        pages[run].setdefault(page, [])
        if p["status"] == 200:
            pages[run][page].append(p)
    out = {}
    for run, by_page in pages.items():
        kinds = {}
        for page, oks in by_page.items():
            if oks:
                best = max(oks, key=lambda p: p["attempt"])
                kind, value = B.classify(200, best["body"])
                kinds[page] = (kind, len(value) if value is not None else None, best["body"])
        k = 1
        while k in kinds and kinds[k][0] == "data":
            k += 1
        total = sum(kinds[p][1] for p in range(1, k))
        out[run] = (k, kinds.get(k, ("missing",))[0], total, kinds)
    return out


def test_bad_page_quarantine(spark, odd):
    want = Counter()
    for key, p in _attempts(odd).items():
        if p["status"] == 200:
            r = _reason(p["body"])
            if r:
                want[key + (r, p["body"])] += 1
    got = Counter(tuple(r[:6]) + (bytes(r.body),) for r in E.bad_page_quarantine(spark, odd).collect())
    assert got == want


def test_raw_landing(spark, odd, scratch):
    want = Counter()
    for run, (k, _, _, kinds) in _progress(odd).items():
        for page in range(1, k):
            want[run + (page, kinds[page][2])] += 1
    got = Counter(tuple(r[:4]) + (bytes(r.body),) for r in E.raw_landing(spark, odd, warehouse=scratch).collect())
    assert got == want


def test_marker_audit(spark, odd):
    prog = _progress(odd)
    want = Counter()
    for m in B.table(odd, "run_markers"):
        if m["run_id"] is None or m["file_name"] != "_SUCCESS":
            continue
        run = (m["feed"], m["ingestion_date"], m["run_id"])
        try:
            payload = json.loads(m["content"])
        except ValueError:
            payload = None
        payload = payload if isinstance(payload, dict) else {}

        def typed(name, kind):
            v = payload.get(name)
            return v if isinstance(v, kind) and not isinstance(v, bool) else None

        rid, pages, records = typed("run_id", str), typed("total_pages", int), typed("total_records", int)
        k, _, total, _ = prog.get(run, (1, None, 0, {}))
        landed_pages, landed_records = (k - 1, total) if run in prog else (0, 0)
        ok = rid == run[2] and pages == landed_pages and records == landed_records
        want[run + (rid, pages, records, landed_pages, landed_records, bool(ok))] += 1
    got = Counter(tuple(r) for r in E.marker_audit(spark, odd).collect())
    assert got == want


def test_paged_source_simulation(spark, odd):
    log = _attempts(odd)
    by_page = defaultdict(dict)
    for key, p in log.items():
        by_page[key[:4]][key[4]] = p
    runs = {key[:3] for key in log}
    want = Counter()
    for run in runs:
        rows, page, failed = [], 1, False
        while True:
            attempts_of_page = by_page.get(run + (page,))
            result = None
            for attempt in range(1, 4):
                if not attempts_of_page:
                    status, body = 200, b"[]"
                else:
                    p = attempts_of_page.get(attempt) or attempts_of_page[max(attempts_of_page)]
                    status, body = p["status"], p["body"]
                if status == 200:
                    result = (attempt, body)
                    break
            if result is None:
                failed = True
                break
            kind, _ = B.classify(200, result[1])
            if kind == "invalid":
                failed = True
                break
            if kind == "end":
                break
            rows.append(run + (page, result[0], result[1]))
            page += 1
        if not failed:
            for r in rows:
                want[r] += 1
    got = Counter(tuple(r[:5]) + (bytes(r.body),) for r in E.paged_source(spark, odd, wave_pages=2).collect())
    assert got == want


def test_recover_interrupted_runs(spark, odd):
    prog = _progress(odd)
    registry = {r["feed"]: r for r in B.table(odd, "feed_registry")}
    committed = {(m["feed"], m["ingestion_date"], m["run_id"]) for m in B.table(odd, "run_markers")
                 if m["run_id"] is not None and m["file_name"] == "_SUCCESS"}
    want = Counter()
    seen_days = set()
    for m in B.table(odd, "run_markers"):
        if m["run_id"] is not None or m["file_name"] != "_SUCCESS":
            continue
        day = (m["feed"], m["ingestion_date"])
        if day in seen_days:
            continue
        seen_days.add(day)
        try:
            payload = json.loads(m["content"])
        except ValueError:
            payload = None
        rid = payload.get("run_id") if isinstance(payload, dict) else None
        rid = rid if isinstance(rid, str) else None
        if rid is not None and day + (rid,) in committed:
            continue
        run = day + (rid,)
        has_pages = run in prog
        complete = has_pages and prog[run][1] == "end"
        total = prog[run][2] if complete else None
        reg = registry.get(m["feed"])
        commit = complete and total > 0 and reg is not None and total >= reg["expected_min"]
        want[run + (has_pages, complete, total, "commit" if commit else "refetch")] += 1
    got = Counter(tuple(r) for r in E.recover_interrupted_runs(spark, odd).collect())
    assert got == want


def test_retained_records(spark, odd):
    current = {rec[5] for rec in B.scan(odd, B.latest_runs(odd)) if rec[5] is not None}
    want = Counter()
    for r in B.table(odd, "venue_dim"):
        if r["id"] is not None and r["id"] not in current:
            ts = r["ingestion_timestamp"].replace(tzinfo=None) if r["ingestion_timestamp"] else None
            want[(r["id"], r["name"], r["country"], r["state"], ts)] += 1
    got = Counter(tuple(r) for r in E.retained_records(spark, odd).collect())
    assert got == want
