"""Words of Arrow text columns as NumPy arrays.

Word-level operators work on whole batches at once: the UTF-8 buffer of a text
column is cut at white space (space and tab to carriage return), every word
gets a 64-bit key, and runs of words get keys that combine those of their
words. Equal words and equal runs always have equal keys; different ones share
a key with a chance of about one in 2**64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_MASK = 2**64 - 1


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys; a one-to-one mapping."""
    keys = keys ^ (keys >> np.uint64(33))
    keys = keys * np.uint64(0xFF51AFD7ED558CCD)
    keys ^= keys >> np.uint64(33)
    keys *= np.uint64(0xC4CEB9FE1A85EC53)
    keys ^= keys >> np.uint64(33)
    return keys


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys, sorted."""
    keys = np.sort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2**64."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (self._table(b, n) for b in (self.base, pow(self.base, -1, 2**64)))
        return self.up, self.down

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


_POWERS = _Powers(_STEP)


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``start`` and ``stop`` are byte positions in ``data``, ``key`` the words'
    keys. Text ``d`` owns the words ``first[d]`` to ``first[d + 1]`` and the
    bytes ``at[d]`` to ``at[d + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    key: np.ndarray
    at: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of all runs of ``width`` words inside a text."""
        ends = np.repeat(self.first[1:], self.counts())
        at = np.flatnonzero(np.arange(len(self.key)) + width <= ends)
        return at, run_keys(self.key, width)[at] if len(at) else np.zeros(0, dtype=np.uint64)


def text_buffer(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the byte offset of each; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and at[-1] else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), at - at[0]


def split_words(texts: pa.Array, lower: bool = False, gaps: bytes | None = None) -> Words:
    """Cut texts at white space, or at the ASCII characters ``gaps``; ``lower`` maps A-Z to a-z first."""
    data, at = text_buffer(texts, lower)
    between = _SPACE
    if gaps is not None:
        between = np.zeros(256, dtype=bool)
        between[list(gaps)] = True
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(between[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    joints = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]  # a text ends where the next begins
    opens[joints] |= inside[1:-1][joints]
    closes[joints - 1] |= inside[1:-1][joints - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, stop, np.searchsorted(start, at), _word_keys(data, start, stop), at)


def _word_keys(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A key for the bytes of each word, found from running sums over short pieces of the buffer."""
    keys, k = np.empty(len(start), dtype=np.uint64), 0
    while k < len(start):
        base = start[k]
        until = max(k + 1, int(np.searchsorted(stop, base + PIECE_BYTES, side="right")))
        size = int(stop[until - 1] - base)
        up, down = _POWERS.upto(max(size, PIECE_BYTES))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[base : base + size]] * up[:size], out=sums[1:])
        a, b = start[k:until] - base, stop[k:until] - base
        keys[k:until] = (sums[b] - sums[a]) * down[a]
        k = until
    return mix(keys)


def run_keys(keys: np.ndarray, width: int, step: int = _WORD_STEP) -> np.ndarray:
    """Keys of ``width`` consecutive entries from each position on, by doubling; the tail is not meaningful."""
    out, have, bit = np.zeros(len(keys), dtype=np.uint64), 0, 1
    power = keys
    while True:
        if width & bit:
            ahead = np.zeros(len(keys), dtype=np.uint64)
            ahead[: max(0, len(keys) - have)] = power[have:]
            out = out * np.uint64(pow(step, bit, 2**64)) + ahead
            have += bit
        if have == width:
            return mix(out ^ np.uint64(width * _STEP & _MASK))
        ahead = np.zeros(len(keys), dtype=np.uint64)
        ahead[: max(0, len(keys) - bit)] = power[bit:]
        power = power * np.uint64(pow(step, bit, 2**64)) + ahead
        bit *= 2


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row with more."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(at, until - at)
            at = until
