"""Plain versions of the text operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def copies(docs: dict[int, str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc, text in docs.items():
        groups[text or ""].append(doc)
    return {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}


def passages(docs: dict[int, str | None], width: int) -> dict[int, tuple]:
    all_words = {d: words(t) for d, t in docs.items()}
    seen = Counter(tuple(w[n : n + width]) for w in all_words.values() for n in range(len(w) - width + 1))
    out = {}
    for doc, own in all_words.items():
        gone = {n + k for n in range(len(own) - width + 1) if seen[tuple(own[n : n + width])] > 1 for k in range(width)}
        out[doc] = (len(own), len(gone), " ".join(w for n, w in enumerate(own) if n not in gone))
    return out


def near(docs: dict[int, str | None], width: int) -> dict[int, tuple]:
    sets = {}
    for doc, text in docs.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(own[n : n + width]) for n in range(max(1, len(own) - width + 1))} if own else set()
    root = {d: d for d in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d], root[d] == d) for d in docs}


def audit(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    """Apply the five text filters in every order; ``docs`` holds id, text and source."""
    good, toxic = ({d for d, *marks in labels if marks[at] == 1} for at in (0, 1))
    first, parts, out = {}, defaultdict(list), {}
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text, source in docs:
        text = text or ""
        own = words(text)
        fails = {
            "A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc is not None and first[text] < doc}
        parts[source or ""].append(({f for f in fails if fails[f]}, doc in good, doc in toxic))
    for part, rows in parts.items():
        total, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = rows
            for step, own in enumerate(order, 1):
                gone, left = [r for r in left if own in r[0]], [r for r in left if own not in r[0]]
                total[own] += len(gone)
                steps["".join(order), step] = own, (
                    len(left), len(gone), sum(own in r[0] for r in rows) - len(gone), sum(r[0] == {own} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
        out |= {(part, *at): (*counts, total[own]) for at, (own, counts) in steps.items()}
    return out


def collocations(docs: list[tuple], least: int, top: int, longest: int = 5) -> set[tuple]:
    """Count every phrase and apply the rules to each; ``docs`` holds text and language."""
    seen, total, out = defaultdict(Counter), Counter(), set()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^ \t]+", piece)
            total[lang] += len(own)
            seen[lang].update(tuple(own[n : n + k]) for k in range(1, longest + 1) for n in range(len(own) - k + 1))
    for lang, counts in seen.items():
        frequent, rows = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}, []
        covered = {p[n : n + k] for p, a in frequent.items() for k in range(2, len(p)) for n in range(len(p) - k + 1) if a >= counts[p[n : n + k]]}
        for phrase in frequent.keys() - covered:
            a = frequent[phrase]
            score, cut = min((1000 * a * total[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


def near_vectors(vectors: dict[int, list | None], cosine: float) -> dict[int, tuple]:
    size = max(Counter(len(v) for v in vectors.values() if v is not None).items(), key=lambda x: x[1])[0]
    fine = {k: np.array(v) for k, v in vectors.items() if v is not None and len(v) == size and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(fine))
    units = np.array([fine[k] / np.linalg.norm(fine[k]) for k in ids])
    near = units @ units.T >= cosine
    component = ids.copy()
    while True:
        least = np.where(near, component[None, :], component[:, None]).min(axis=1)
        if (least == component).all():
            break
        component = least
    found = {int(k): (int(n) - 1, int(c), bool(c == k)) for k, n, c in zip(ids, near.sum(axis=1), component)}
    return {k: found.get(k, (0, k, True)) for k in vectors}
