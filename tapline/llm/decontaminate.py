"""Benchmark items that documents contain, word for word or with small edits.

A random walk (the CGK embedding) reads a word sequence and writes one word per
step; after each step a coin that depends on the step and the word read decides
whether to move on. Two sequences with few edits between them soon walk in step
again, so edit distance becomes Hamming distance between what they wrote.
Sampling a few written words gives a key that similar sequences often share;
several walks with new coins and samples bring the chance to miss a passage down.

Walks start at every word of every document and every item. Walks that meet never part, so those that
meet before the first sampled step are followed once. Each shared key names an
item-sized window of the document, and the exact edit distance between the item
and the window decides. An unedited item is always found, and one with up to a
fifth of its words edited at least 19 times in 20, whatever its length.

Words are compared without regard to the case of A-Z or to the kind of white
space. Items of fewer than ``MIN_WORDS`` words are found unedited only, by a key of
all their words: with another word they would often be another question. Without
items or without texts the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.words import Words, mix, run_keys, slices, split_words

MIN_WORDS = 8
#: Walks, words sampled from each, and the last step at which one may be.
WALKS, SAMPLES = 8, 4
LAST_STEP = 5 + 2 * (SAMPLES - 1)
#: Items below SHORT_WORDS words are also looked for by walks that sample fewer words, from their first step on.
SHORT_WORDS, SHORT_WALKS, SHORT_SAMPLES = 20, 4, 3
#: Benchmark items that are searched for in one pass over the corpus.
ITEMS_PER_PASS = 20_000
_KEY_BITS = 22


class _Walk:
    """One random walk: its coins and its sampled steps, two apart."""

    def __init__(self, number: int, first: int = 4, samples: int = SAMPLES):
        rng = np.random.default_rng(number)
        self.coins = rng.integers(1, 2**63, LAST_STEP + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        steps = rng.integers(first, first + 2) + 2 * np.arange(samples)
        self.sampled, self.number = set(steps.tolist()), np.uint64(number + 1)

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where walks stood at their first and last sampled steps, and their keys.

        ``words`` ends with padding, so that walks near the end have words to read.
        """
        at, key, begun = np.arange(len(words) - LAST_STEP - 1), None, None
        for step in range(max(self.sampled) + 1):
            read = words[at]
            if step in self.sampled:
                if key is None:
                    begun, key = at, np.full(len(at), self.number)
                else:  # a walk that stood still since the last sample says too little
                    moved = at != before
                    begun, key, at, read = begun[moved], key[moved], at[moved], read[moved]
                key, before = mix(key * np.uint64(0xD1342543DE82EF95) + read), at
            at = at + (read * self.coins[step] >> np.uint64(63)).astype(np.int64)
            if key is None and step % 2:
                new = np.ones(len(at), dtype=bool)
                new[1:] = at[1:] != at[:-1]
                at = at[new]
        return begun, before, key


class _Straight:
    """Reads ``MIN_WORDS`` words in a row, so that unedited items are never missed."""

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.arange(max(0, len(words) - LAST_STEP - MIN_WORDS))
        return at, at + MIN_WORDS - 1, run_keys(words, MIN_WORDS)[at]


def _padded(words: np.ndarray) -> np.ndarray:
    return np.concatenate((words, np.zeros(LAST_STEP + 1, dtype=np.uint64)))


class Items:
    """Benchmark items of one pass, indexed by the keys of their walks, or of all their words if they are short."""

    def __init__(self, ids: list[int], words: Words):
        self.ids = ids
        self.words = [words.key[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.short = {}
        for width in range(1, MIN_WORDS):
            own = np.flatnonzero(self.lengths == width)
            if len(own):
                key = run_keys(words.key, width)[words.first[own]]
                order = np.argsort(key, kind="stable")
                self.short[width] = key[order], own[order]
        self.walks, close = [_Straight(), *map(_Walk, range(WALKS))], []
        if ((self.lengths >= MIN_WORDS) & (self.lengths < SHORT_WORDS)).any():
            close = [_Walk(n, 0, SHORT_SAMPLES) for n in range(WALKS, WALKS + SHORT_WALKS)]
        keys, item, place = [], [], []
        for n, own in enumerate(self.words):
            if len(own) >= MIN_WORDS:
                for walk in self.walks + close * (len(own) < SHORT_WORDS):
                    at, last, key = walk.keys(_padded(own))
                    inside = last < len(own)
                    keys.append(key[inside])
                    place.append(at[inside])
                    item.append(np.full(inside.sum(), n))
        self.walks += close
        self.keys = np.concatenate([np.zeros(0, dtype=np.uint64), *keys])
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        self.item = np.concatenate([np.zeros(0, dtype=np.int64), *item])[order]
        self.place = np.concatenate([np.zeros(0, dtype=np.int64), *place])[order]
        self.seen = np.zeros(1 << _KEY_BITS, dtype=bool)  # a quick look before the search
        self.seen[(self.keys >> np.uint64(64 - _KEY_BITS)).astype(np.int64)] = True

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, the word positions at which they may begin in ``words``, and a position inside each match."""
        items, begins, stood = [], [], []
        for walk in self.walks:
            at, _, key = walk.keys(_padded(words))
            maybe = self.seen[(key >> np.uint64(64 - _KEY_BITS)).astype(np.int64)]
            at, key = at[maybe], key[maybe]
            low, high = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
            many = high - low
            entry = np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())
            items.append(self.item[entry])
            stood.append(np.repeat(at, many))
            begins.append(stood[-1] - self.place[entry])
        return tuple(map(np.concatenate, (items, begins, stood)))

    def unedited(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, no edits, first and last word of each short item's first place in each text."""
        for width, (keys, item) in self.short.items():
            at, key = words.runs(width)
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            hit = high > low
            at, low, high = at[hit], low[hit], high[hit]
            text = np.searchsorted(words.first, at, "right") - 1
            _, new = np.unique(text * len(keys) + low, return_index=True)
            for owner, place, a, b in zip(*(x[new].tolist() for x in (text, at - words.first[text], low, high))):
                for n in item[a:b].tolist():
                    yield owner, self.ids[n], 0, place, place + width


def closest(item: np.ndarray, window: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any stretch of ``window``, and that stretch."""
    places = np.arange(len(window) + 1)
    cost, origin = np.zeros(len(window) + 1, dtype=np.int64), places.copy()
    for n, word in enumerate(item, 1):
        swap = np.append(n, cost[:-1] + (window != word))
        drop = cost + 1
        best = np.minimum(swap, drop)
        best_origin = np.where(swap <= drop, np.append(0, origin[:-1]), origin)
        # Skipping words of the window: the cheapest earlier place plus the distance from it.
        reach = np.minimum.accumulate((best - places) * (len(window) + 1) + places)
        source = reach % (len(window) + 1)
        cost, origin = best[source] + places - source, best_origin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


def _search(texts: pa.Array, items: Items, edits: float) -> list[tuple[int, int, int, int, int]]:
    """Text number, item id, edits, first and last word of every item found in ``texts``."""
    words = split_words(texts, lower=True)
    item, begin, at = items.candidates(words.key)
    lengths = items.lengths[item]
    slack = np.ceil(lengths * edits).astype(np.int64) + 1
    owner = np.searchsorted(words.first, at, "right") - 1
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, n, start, size, room in set(zip(*(x.tolist() for x in (owner, item, begin, lengths, slack)))):
        if text == len(texts) or best.get((text, n), (1,))[0] == 0:
            continue
        own = int(words.first[text])
        low, high = max(start - room, own), min(start + size + room, int(words.first[text + 1]))
        cost, first, last = closest(items.words[n], words.key[low:high])
        found = (cost, low - own + first, low - own + last)
        if cost <= edits * size and found < best.get((text, n), (size + 1,)):
            best[text, n] = found
    return [*((text, items.ids[n], *found) for (text, n), found in sorted(best.items())), *items.unedited(words)]


def _passes(benchmark: DataFrame, per_pass: int, min_words: int = 1) -> Iterator[Items]:
    """All items of ``min_words`` words or more, in parts of about ``per_pass``, so that what each task holds is bounded."""
    passes = max(1, -(-benchmark.count() // per_pass))
    for n in range(passes):
        own = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).select("item_id", "text").filter("item_id is not null").toArrow()
        texts = pa.array(own["text"].to_pylist(), pa.large_string())
        enough = pa.array(split_words(texts).counts() >= min_words)
        yield Items(own["item_id"].filter(enough).to_pylist(), split_words(texts.filter(enough), lower=True))


def find_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, id_col: str = "doc_id", text: str = "text", per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``edits`` is the largest share of an item's words that may be inserted, left
    out or replaced, if it has ``MIN_WORDS`` words or more; shorter ones are found
    unedited. Gives the document's id, ``item_id``, ``edits``, and the words
    ``start_word`` to ``end_word`` (exclusive) of the closest stretch. ``benchmark`` has
    ``item_id`` (integer) and ``text``; the corpus is read once for every
    ``per_pass`` items.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    names = ["item_id", "edits", "start_word", "end_word"]

    def search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array(_search(batch.column("text"), items, edits), dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(found[0])), *map(pa.array, found[1:])], ["id", *names])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names)
    parts = [rows.mapInArrow(lambda b, items=items: search(b, items), schema) for items in _passes(benchmark, per_pass)]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", id_col)


def drop_documents_with_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, text: str = "text", per_pass: int = ITEMS_PER_PASS, min_words: int = 1) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item of ``min_words`` words or more, with all their columns."""
    column, schema = docs.columns.index(text), docs.schema

    def clean(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[[row for row, *_ in _search(batch.column(column), items, edits)]] = False
            yield batch.filter(pa.array(keep))

    for items in _passes(benchmark, per_pass, min_words):
        docs = docs.mapInArrow(lambda b, items=items: clean(b, items), schema)
    return docs
