"""Removal of passages that occur more than once, anywhere in a corpus.

A window is ``width`` consecutive words of one document. Every word is removed
that lies in a window whose words also start somewhere else.

Not every window is compared. The positions of a document that fall on a
difference cover, a few residues modulo a period such that any two positions
reach the cover after the same step, carry anchors: keys of the next
``width - period + 1`` words. Two equal windows always share an anchor, whatever
their alignment. Anchors that occur twice say where repeated windows can start;
only there the match is extended to full windows, which alone decide.

Keys meet in one sorted shuffle. Keys that repeat within one batch are settled
before it and sent on once, so a passage that many documents share does not pile
up in one task.

Ids are integers. Rows that share an id count as one document with several
texts: what is marked in one is removed at the same places of the others. Rows
without an id are told apart by their text. NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.words import mix, run_keys, slices, split_words, text_buffer
from tapline.session import cut_lineage

WIDTH = 35
#: Differences of these residues give every residue modulo 21.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Kinds of spans: a key seen once so far, one known to repeat, and positions that need no more comparing.
ONCE, AGAIN, SETTLED = 0, 1, 2
SPANS = "key long, id long, span long"


def _pack(start: np.ndarray, count: np.ndarray | int, kind: np.ndarray | int) -> np.ndarray:
    return start << 32 | count << 2 | kind


def _ranges(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping or touching ranges of each owner; input is sorted by owner and start, with rising stops."""
    new = np.ones(len(start), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > stop[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1) if len(start) else np.zeros(0, dtype=np.int64)
    return owner[new], start[new], stop[last]


def _spans(ids: np.ndarray, keys: np.ndarray, owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle: each key of the batch once, and the places where keys repeat within it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    many = ~first
    many[:-1] |= ~first[1:]
    one, again = order[first], np.sort(order[many])
    places = _ranges(owner[again], start[again], stop[again])
    span = _pack(start[one], stop[one] - start[one], many[first].astype(np.int64))
    settled = _pack(places[1], places[2] - places[1], SETTLED)
    spread = mix(ids[places[0]].view(np.uint64) + places[1].astype(np.uint64))
    return pa.RecordBatch.from_arrays([
        np.concatenate((keys[one], spread)).view(np.int64),
        np.concatenate((ids[owner[one]], ids[places[0]])),
        np.concatenate((span, settled)),
    ], ["key", "id", "span"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key those whose key occurs again, and all settled ones."""
    held, held_hit = None, False
    for batch in batches:
        rows = [c.to_numpy() for c in batch.columns]
        kind = rows[2] & 3
        done = [r[kind == SETTLED] for r in rows]
        rows = [r[kind != SETTLED] for r in rows]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        if len(rows[0]):
            same = rows[0][1:] == rows[0][:-1]
            hit = (rows[2] & 3) == AGAIN
            hit[1:] |= same
            hit[:-1] |= same
            hit[0] |= held_hit
            held, held_hit = [r[-1:] for r in rows], bool(hit[-1])
            done = [np.concatenate((d, r[:-1][hit[:-1]])) for d, r in zip(done, rows)]
        yield pa.RecordBatch.from_arrays(done[1:], ["id", "span"])
    if held is not None and held_hit:
        yield pa.RecordBatch.from_arrays(held[1:], ["id", "span"])


def _places(spans: DataFrame) -> DataFrame:
    """For each document the ranges of word positions whose keys occur again."""
    found = spans.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, "id long, span long")
    return found.groupBy("id").agg(F.collect_list("span").alias("spans"))


def _flags(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """One flag for each word (``first`` as in Words): whether a span of its document covers it."""
    edges = np.zeros(first[-1] + 1, dtype=np.int64)
    flat = spans.flatten().to_numpy()
    sizes = np.array([len(s) if s is not None else 0 for s in spans])
    base, limit = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
    start = np.minimum(base + (flat >> 32), limit)
    np.add.at(edges, start, 1)
    np.add.at(edges, np.minimum(start + (flat >> 2 & 2**30 - 1), limit), -1)
    return np.cumsum(edges)[:-1] > 0


def _keyed(batches: Iterator[pa.RecordBatch], width: int, anchors: bool) -> Iterator[pa.RecordBatch]:
    """Spans of anchors, or of the full windows that can start where anchors repeat."""
    cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        found, rows = [], 0
        for part in slices([batch]):
            words = split_words(part.column("text"))
            owner = words.text_of()
            place = np.arange(len(owner)) - words.first[owner]
            last = words.counts()[owner] - width  # last window start of the document
            if anchors:
                size = width - PERIOD + 1
                at = np.flatnonzero(cover[place % PERIOD] & (last >= 0) & (place <= last + PERIOD - 1))
                start, stop = np.maximum(place[at] - PERIOD + 1, 0), np.minimum(place[at], last[at]) + 1
            else:
                size = width
                at = np.flatnonzero(_flags(part.column("spans"), words.first) & (place <= last))
                start, stop = place[at], place[at] + 1
            if len(at):
                found.append((run_keys(words.key, size)[at], owner[at] + rows, start, stop))
            rows += part.num_rows
        if found:
            yield _spans(batch.column("id").to_numpy(), *(np.concatenate(x) for x in zip(*found)))


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that windows starting at the given places cover."""
    for batch in (part for whole in batches for part in slices([whole])):
        data, at = text_buffer(batch.column("text"))
        raw = data.tobytes()
        out = []
        for row, spans in enumerate(batch.column("spans")):
            words = raw[at[row] : at[row + 1]].split()
            total = len(words)
            if spans.is_valid:
                for span in spans.values.to_numpy():
                    start = span >> 32
                    stop = start + (span >> 2 & 2**30 - 1) + width - 1
                    words[start:stop] = [None] * len(words[start:stop])
                words = [w for w in words if w is not None]
            kept = b" ".join(words)
            out.append((total, total - len(words), kept))
        total, removed, kept = zip(*out)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
        ], ["doc", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove repeated passages of ``width`` words or more from whole texts.

    One row per row of ``docs``: the id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay, joined by single spaces.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD}")
    rows = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text)).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    starts = cut_lineage(_places(rows.select("id", "text").mapInArrow(lambda b: _keyed(b, width, True), SPANS)))
    near = rows.join(starts, "id").select("doc", "id", "text", "spans")
    # Left in one plan with the join below, so that both use one shuffle of the texts.
    windows = _places(near.mapInArrow(lambda b: _keyed(b, width, False), SPANS))
    return rows.join(windows, "id", "left").select("doc", "text", "spans").mapInArrow(
        lambda b: _cut(b, width), f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("doc", id_col)
