"""A quality classifier: histogram gradient-boosted trees over document statistics.

Each text becomes a short row of statistics: shares of character classes, word
and line lengths, how many words and lines repeat. Trees are grown on binned
statistics, one level at a time, from sums of gradients in each bin. A trained
model is four flat arrays, and all rows of a batch go down a tree together.

Statistics are computed for every document. Training reads those of at most
``max_rows`` labelled documents, chosen by a hash of their ids.
NULL counts as empty; an empty text has statistics of zero and a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.words import distinct, slices, split_words
from tapline.session import cut_lineage

MAX_ROWS = 50_000
CLASSES = ("lower", "upper", "digit", "space", "newline", "stop", "mark", "symbol", "wide")
FEATURES = (
    *(f"{name}_share" for name in CLASSES), "length", "words", "word_length", "long_words", "distinct_words",
    "repeated_runs", "marked_words", "capital_words", "line_length", "distinct_lines",
)


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("symbol"))
    for name, members in (("mark", b",;:'\"()-?!"), ("stop", b"."), ("space", b" \t\r\v\f"), ("newline", b"\n"), ("digit", b"0123456789")):
        table[list(members)] = CLASSES.index(name)
    table[97:123], table[65:91], table[128:] = CLASSES.index("lower"), CLASSES.index("upper"), CLASSES.index("wide")
    return table


_CLASS = _class_table()
_LETTER = np.isin(_CLASS, [CLASSES.index(n) for n in ("lower", "upper", "wide")])


def _distinct(owner: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Share of different keys among those of each owner; 0 without keys."""
    own = owner.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20)
    counts = np.bincount((distinct(own) >> np.uint64(44)).astype(np.int64), minlength=n)
    return counts / np.maximum(np.bincount(owner, minlength=n), 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text."""
    words, n = split_words(texts), len(texts)
    counts, owner = words.counts(), words.text_of()
    sizes = np.diff(words.at)
    kinds = _CLASS[words.data]
    shares = np.bincount(np.repeat(np.arange(n) * len(CLASSES), sizes) + kinds, minlength=n * len(CLASSES)).reshape(n, -1)
    some = np.maximum(counts, 1)
    length = words.stop - words.start
    total = lambda values: np.bincount(owner, weights=values, minlength=n) / some
    runs_at, runs = words.runs(3)
    # Lines are told apart by the sum of their words' keys.
    breaks = np.searchsorted(np.flatnonzero(kinds == CLASSES.index("newline")), words.start)
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    lines = np.add.reduceat(words.key, np.flatnonzero(new)) if len(owner) else words.key
    n_lines = np.maximum(np.bincount(owner[new], minlength=n), 1)
    return np.column_stack((
        shares / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(counts), total(length), total(length > 12),
        _distinct(owner, words.key, n), 1 - _distinct(owner[runs_at], runs, n),
        total(~_LETTER[words.data[words.stop - 1]]), total(kinds[words.start] == CLASSES.index("upper")),
        sizes / n_lines, _distinct(owner[new], lines, n),
    )).astype(np.float64)


@dataclass
class Trees:
    """Complete binary trees as arrays, one row each; ``value`` holds the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row, between 0 and 1."""
        margin, every = np.full(len(rows), self.base), np.arange(len(rows))
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Boost ``trees`` trees of ``depth`` levels on logistic loss."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(mean / (1 - mean)))
    inner, width = 2**depth - 1, rows.shape[1]
    model = Trees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if not len(rows):
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)]) + np.arange(width) * bins
    margin = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            cell = (binned + ((node - first) * width * bins)[:, None]).ravel()
            left = [np.bincount(cell, np.repeat(v, width), many * width * bins).reshape(many, width, bins).cumsum(axis=2) for v in (slope, curve)]
            whole = [s[:, :, -1:] for s in left]
            gain = left[0] ** 2 / (left[1] + ridge) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + ridge) - whole[0] ** 2 / (whole[1] + ridge)
            for n, best in enumerate(gain.reshape(many, -1).argmax(axis=1)):
                feature, cut = divmod(int(best), bins)
                if gain[n, feature, cut] > 1e-6 and cut < len(edges[feature]):
                    model.feature[tree, first + n], model.threshold[tree, first + n] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[tree, node]] > model.threshold[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        margin += model.value[tree, leaf]
    return model


def measure(rows: DataFrame) -> DataFrame:
    """Statistics (``id``, ``stats``) of ``rows`` (``id``, ``text``)."""
    kind = rows.schema["id"].dataType.simpleString()

    def values_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.FixedSizeListArray.from_arrays(values.ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))], ["id", "stats"])

    return rows.mapInArrow(values_of, f"id {kind}, stats array<double>")


def known_labels(labels: DataFrame, id_col: str) -> DataFrame:
    """One usable label (``id``, ``quality``) for each labelled id."""
    return labels.filter("quality in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"))


def _first(rows: DataFrame, max_rows: int) -> DataFrame:
    return rows.orderBy(F.xxhash64("id"), "id").limit(max_rows)


def train(measured: DataFrame, known: DataFrame, max_rows: int = MAX_ROWS) -> Trees:
    """A model of the statistics ``measured`` and the labels ``known``. Without
    usable labels it scores every document 0.5."""
    sample = _first(measured.join(known, "id"), max_rows).select("stats", "quality").toArrow()
    return fit(np.array(sample["stats"].to_pylist(), dtype=np.float64).reshape(-1, len(FEATURES)), np.array(sample["quality"].to_pylist(), dtype=np.float64))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``score`` (higher: label 1 is likelier)
    and ``predicted`` (1 from a score of 0.5 on)."""
    measured = cut_lineage(measure(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))))
    model = train(measured, known_labels(labels, id_col), max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("stats").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(values))], ["id", "score"])

    return measured.mapInArrow(score, f"id {measured.schema['id'].dataType.simpleString()}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with all their columns.

    The rows to learn from are chosen by their ids first, so that only these are
    measured twice.
    """
    rows, known = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), known_labels(labels, id_col)
    chosen = _first(rows.select("id").join(known, "id"), max_rows).select("id").distinct()
    model = train(measure(rows.join(F.broadcast(chosen), "id", "left_semi")), known, max_rows)
    at = docs.columns.index(text)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(model.score(statistics(batch.column(at))) >= 0.5))

    return docs.mapInArrow(good, docs.schema)
