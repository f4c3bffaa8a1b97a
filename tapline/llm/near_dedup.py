"""Near-duplicate groups by SuperMinHash.

A text's set is made of its distinct word shingles. Each shingle of a set gets
ranks 0, 1, 2, ... in the slots of a signature, in an order of its own, so the
slots of one signature depend on each other and estimate the overlap of two
sets with less variance than independent minima would. A set is done as soon as
no further rank can lower any slot, which for most texts is after a few ranks.

Signatures are cut into bands. Sets that share a band are compared by their
signatures, with a margin far below the wanted similarity, and fall into
clusters; within a cluster the full sets are compared, which alone decides.
Documents linked directly or through others form one component.

Equal sets are merged first, so copies cost nothing further. The chance to miss
a link is (1 - s**5)**32 for two sets of similarity s: 3 in a million at 0.8.

A text without words has an empty set and is linked with nothing; one with
fewer words than a shingle has the whole sequence as its only shingle. NULL
counts as empty. Rows without an id are returned without a component and kept.
Ids are integers; rows that share an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.linking import BLOCK, link_groups
from tapline.llm.words import distinct, mix, run_keys, slices, split_words
from tapline.operators.components import components
from tapline.session import cut_lineage

BANDS, ROWS = 32, 5
SLOTS = BANDS * ROWS
#: Six standard deviations of the signature's estimate below a similarity of 0.8.
MARGIN = 0.2
#: Shingle keys of other texts that are compared with one text in one go.
KEYS_AT_ONCE = 1 << 18
_HALF = np.uint64(32)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, sorted, one text after the other, and where each text's begin."""
    words = split_words(texts, lower=True)
    counts = words.counts()
    lengths = np.where(counts < width, np.minimum(counts, 1), counts - width + 1)
    at = np.concatenate(([0], np.cumsum(lengths)))
    keys = np.empty(at[-1], dtype=np.uint64)
    long = np.repeat(counts >= width, lengths)
    keys[long] = words.runs(width)[1]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = words.key[words.first[short][:, None] + np.arange(n)]
            keys[at[short]] = [run_keys(row, n)[0] for row in whole]
    sets = [distinct(keys[a:b]) for a, b in zip(at[:-1], at[1:])]
    return (np.concatenate(sets) if sets else keys), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def super_minhash(keys: np.ndarray, owner: np.ndarray, n: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures of ``n`` sets, one row each; set ``owner[i]`` holds ``keys[i]``.

    A slot holds the least of rank * 2**32 + a random 32-bit number.
    """
    least = np.full(n * slots, 2**64 - 1, dtype=np.uint64)
    swapped: list[np.ndarray] = []  # for each rank the position that changed places with it
    for rank in range(slots):
        draw = mix(keys + np.uint64(rank * 0x9E3779B97F4A7C15 & 2**64 - 1))
        pick = rank + ((draw >> _HALF) * np.uint64(slots - rank) >> _HALF).astype(np.int64)
        slot = pick.copy()
        for earlier in range(rank - 1, -1, -1):
            slot[swapped[earlier] == slot] = earlier
        np.minimum.at(least, owner * slots + slot, np.uint64(rank << 32) | (draw & np.uint64(2**32 - 1)))
        open_sets = least.reshape(n, slots).max(axis=1, initial=0) >= np.uint64((rank + 1) << 32)
        more = open_sets[owner]
        if not more.any():
            break
        if more.all():
            swapped.append(pick)
        else:
            keys, owner = keys[more], owner[more]
            swapped = [s[more] for s in [*swapped, pick]]
    return least.reshape(n, slots)


def _signed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, at = shingle_sets(batch.column("text"), width)
        sizes = np.diff(at)
        signature = super_minhash(keys, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
        bands = signature.reshape(-1, BANDS, ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for row in range(ROWS):
            band = mix(band * np.uint64(0xD1342543DE82EF95) + bands[:, :, row])
        sketch = (mix(signature.ravel()) >> np.uint64(56)).astype(np.uint8).reshape(-1, SLOTS)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"),
            pa.array(sizes),
            pa.array([hashlib.blake2b(keys[a:b].tobytes(), digest_size=16).digest() for a, b in zip(at[:-1], at[1:])], pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, len(sizes) * BANDS + 1, BANDS, dtype=np.int32), band.ravel().view(np.int64)),
            pa.array([row.tobytes() for row in sketch], pa.binary()),
        ], ["id", "n_shingles", "digest", "bands", "sketch"])


class _SketchJudge:
    """Compares signatures, one byte for each slot."""

    def __init__(self, bodies: np.ndarray, least: float):
        self.rows = np.frombuffer(b"".join(bodies), dtype=np.uint8).reshape(len(bodies), -1)
        self.least = least * self.rows.shape[1]

    def like(self, one: int, others: np.ndarray) -> np.ndarray:
        return (self.rows[others] == self.rows[one]).sum(axis=1) >= self.least


class _SetJudge:
    """Compares the full shingle sets of texts."""

    def __init__(self, bodies: np.ndarray, width: int, percent: int):
        texts = pa.record_batch([pa.array(bodies, pa.large_string())], ["text"])
        keys, at = zip(*(shingle_sets(part.column("text"), width) for part in slices(iter([texts]))))
        self.keys, self.sizes = np.concatenate(keys), np.concatenate([np.diff(a) for a in at])
        self.at, self.percent, self.codes = np.concatenate(([0], np.cumsum(self.sizes))), percent, None

    def _shared(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.keys[self.at[one] : self.at[one + 1]]
        if len(others) < 8:
            return np.array([len(np.intersect1d(own, self.keys[self.at[o] : self.at[o + 1]], assume_unique=True)) for o in others])
        if self.codes is None:
            self.codes = np.unique(self.keys, return_inverse=True)[1]
            self.known = np.zeros(len(self.keys) + 1, dtype=bool)
        size = self.sizes[others]
        if size.sum() > KEYS_AT_ONCE:
            half = len(others) // 2
            return np.concatenate((self._shared(one, others[:half]), self._shared(one, others[half:])))
        mine = self.codes[self.at[one] : self.at[one + 1]]
        self.known[mine] = True
        ends = np.cumsum(size)
        flat = np.repeat(self.at[others] - ends + size, size) + np.arange(ends[-1])
        sums = np.concatenate(([0], np.cumsum(self.known[self.codes[flat]])))
        self.known[mine] = False
        return sums[ends] - sums[ends - size]

    def like(self, one: int, others: np.ndarray) -> np.ndarray:
        a, b = self.sizes[one], self.sizes[others]
        hit = 100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)
        shared = self._shared(one, others[hit]) if hit.any() else np.zeros(0, dtype=np.int64)
        hit[hit] = 100 * shared >= self.percent * (a + b[hit] - shared)
        return hit


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    One row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id it is linked with, itself included) and
    ``kept`` (whether it is that one).
    """
    least = percent / 100 - MARGIN
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    prints = cut_lineage(rows.mapInArrow(
        lambda batches: _signed(batches, width), "id long, n_shingles long, digest binary, bands array<long>, sketch binary"))
    sets = cut_lineage(prints.filter("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id")))
    chosen = prints.join(sets, ["digest", "id"], "left_semi")
    near = components(link_groups(
        chosen.select(F.explode("bands").alias("key"), "id"), chosen.select("id", F.col("sketch").alias("body")),
        lambda bodies: _SketchJudge(bodies, least), block))
    clusters = near.select(F.col("component").alias("key"), "id").unionByName(
        near.select(F.col("component").alias("key"), F.col("component").alias("id")).distinct())
    linked = components(link_groups(
        clusters, rows.select("id", F.col("text").alias("body")).filter("id is not null and body is not null"),
        lambda bodies: _SetJudge(bodies, width, percent), block))
    named = sets.join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce(F.col("component"), F.col("id"))
    return prints.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
