"""Plain-Python versions of the record scan and curate batch, for tests.

They read the Parquet tables with pyarrow and follow the rules one record at a
time, which is slow but easy to check by eye.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "street", "city",
    "state_province", "state", "postal_code", "country", "latitude", "longitude", "phone", "website_url",
]


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def classify(status: int, body: bytes):
    """(kind, parsed value) of one fetch attempt."""
    if status != 200:
        return "error", None
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid", None
    try:
        value = json.loads(text, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except ValueError:
        return "invalid", None
    if not isinstance(value, list):
        return "invalid", None
    return ("end" if not value else "data"), value


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def scan(root: str, runs: set[tuple] | None = None) -> list[tuple]:
    """Records of committed runs (or of ``runs``): key, pos, sixteen fields."""
    if runs is None:
        runs = {
            (m["feed"], m["ingestion_date"], m["run_id"])
            for m in table(root, "run_markers")
            if m["run_id"] is not None and m["file_name"] == "_SUCCESS"
        }
    best: dict[tuple, dict] = {}
    for row in table(root, "feed_pages"):
        run = (row["feed"], row["ingestion_date"], row["run_id"])
        if run not in runs or row["status"] != 200:
            continue
        key = run + (row["page"],)
        if key not in best or row["attempt"] > best[key]["attempt"]:
            best[key] = row
    per_run = defaultdict(dict)
    for key, row in best.items():
        per_run[key[:3]][key[3]] = classify(200, row["body"])
    out = []
    for run, pages in per_run.items():
        ends = [p for p, (k, _) in pages.items() if k == "end"]
        end = min(ends) if ends else None
        for p, (kind, value) in pages.items():
            if kind != "data" or (end is not None and p >= end):
                continue
            for i, element in enumerate(value, start=1):
                if isinstance(element, dict):
                    fields = tuple(_text(element.get(f)) for f in FIELDS)
                else:
                    fields = (None,) * len(FIELDS)
                out.append(run + (p, i) + fields)
    return out


def initcap(s):
    if s is None:
        return None
    low = s.lower()
    return "".join(c.title() if i == 0 or low[i - 1] == " " else c for i, c in enumerate(low))


NUMBER = re.compile(r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$")
SPECIAL = re.compile(r"^[+-]?(nan|infinity)$", re.IGNORECASE)


def coordinate(s):
    if s is None:
        return None
    t = s.strip()
    if NUMBER.match(t):
        x = float(t)
    elif SPECIAL.match(t):
        x = float(t.lower().replace("infinity", "inf"))
    else:
        return None
    if math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def java_double(x: float) -> str:
    """Text of a double as Spark casts it to a string."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        if "e" in r or "E" in r:
            r = format(Decimal(r), "f")
        return r if "." in r else r + ".0"
    d = Decimal(repr(x))
    sign, digits, exp = d.as_tuple()
    mantissa = "".join(map(str, digits)).rstrip("0") or "0"
    e = exp + len(digits) - 1
    frac = mantissa[1:] or "0"
    return f"{'-' if sign else ''}{mantissa[0]}.{frac}E{e}"


def batch_row(rec: dict) -> dict:
    """Standardised, flagged and hashed record (default rules)."""
    out = {"id": rec["id"]}
    out["name"] = rec["name"].strip(" ") if rec["name"] is not None else None
    out["brewery_type"] = rec["brewery_type"]
    line1 = rec["address_1"] if rec["address_1"] is not None else rec["street"]
    out["address"] = ", ".join(p for p in (line1, rec["address_2"], rec["address_3"]) if p is not None)
    out["postal_code"] = rec["postal_code"]
    out["city"] = initcap(rec["city"].strip(" ")) if rec["city"] is not None else None
    st = rec["state_province"] if rec["state_province"] is not None else rec["state"]
    out["state"] = initcap(st.strip(" ")) if st is not None else None
    out["country"] = initcap(rec["country"].strip(" ")) if rec["country"] is not None else None
    out["latitude"] = coordinate(rec["latitude"])
    out["longitude"] = coordinate(rec["longitude"])
    out["phone"] = re.sub(r"[^0-9+]", "", rec["phone"]) if rec["phone"] is not None else None
    out["website_url"] = rec["website_url"]
    bad = any((out[c] or "").find("�") >= 0 for c in ["name", "address", "country", "city", "state"])
    out["has_proper_encoding"] = not bad
    out["has_geolocation"] = out["latitude"] is not None and out["longitude"] is not None
    out["has_address"] = out["address"] is not None
    out["has_website"] = out["website_url"] is not None
    parts = []
    for c in [
        "name", "brewery_type", "address", "postal_code", "city", "state", "country", "latitude",
        "longitude", "phone", "website_url", "has_proper_encoding", "has_geolocation", "has_address",
        "has_website",
    ]:
        v = out[c]
        if v is None:
            parts.append("")
        elif isinstance(v, bool):
            parts.append("true" if v else "false")
        elif isinstance(v, float):
            parts.append(java_double(v))
        else:
            parts.append(v)
    out["hash_merge"] = hashlib.sha256("||".join(parts).encode("utf-8")).hexdigest()
    return out


def selected_runs(root: str) -> dict[tuple, str]:
    """(feed, day) -> run id chosen for that day (pointer first, else greatest)."""
    committed = defaultdict(set)
    pointers = {}
    for m in table(root, "run_markers"):
        if m["run_id"] is not None and m["file_name"] == "_SUCCESS":
            committed[(m["feed"], m["ingestion_date"])].add(m["run_id"])
        elif m["run_id"] is None and m["file_name"] == "_LATEST":
            pointers[(m["feed"], m["ingestion_date"])] = m["content"].strip(" \t\r\n")
    out = {}
    for day, runs in committed.items():
        p = pointers.get(day)
        out[day] = p if p in runs else max(runs)
    return out


def latest_runs(root: str) -> set[tuple]:
    per_feed = {}
    for (feed, day), run in selected_runs(root).items():
        if feed not in per_feed or day > per_feed[feed][0]:
            per_feed[feed] = (day, run)
    return {(f, d, r) for f, (d, r) in per_feed.items()}


def records(root: str, runs: set[tuple]) -> list[dict]:
    keys = ["feed", "ingestion_date", "run_id", "page", "pos"] + FIELDS
    return [dict(zip(keys, r)) for r in scan(root, runs)]


TOLERANCES = [("has_geolocation", 0.40), ("has_address", 0.05), ("has_website", 0.60), ("has_proper_encoding", 0.01)]


def batch_passes(rows: list[dict]) -> bool:
    """The six silver gates of one batch."""
    if not rows:
        return False
    ids = Counter(r["id"] for r in rows)
    if any(c >= 2 for c in ids.values()):
        return False
    return all(sum(not r[f] for r in rows) / len(rows) <= t for f, t in TOLERANCES)


def merge(target: list[dict], source: list[dict]) -> list[dict]:
    """The default merge: replace changed, keep unchanged, insert new, keep the rest."""
    by_id = {s["id"]: s for s in source if s["id"] is not None}
    out, seen = [], set()
    for t in target:
        s = by_id.get(t["id"]) if t["id"] is not None else None
        if s is None:
            out.append(t)
            continue
        seen.add(t["id"])
        changed = t["hash_merge"] is not None and s["hash_merge"] is not None and t["hash_merge"] != s["hash_merge"]
        out.append(s if changed else t)
    out += [s for s in source if s["id"] is None or s["id"] not in seen]
    return out
