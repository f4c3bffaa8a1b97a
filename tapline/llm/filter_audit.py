"""How document filters interact: what each removes in every order, and its fair share.

A document is described by the set of filters it fails. Counting documents by
that set is all that Spark has to do; everything else follows from the removals
of each coalition, the number of documents that at least one of its filters
rejects. A filter's removals at a step are the difference of two coalitions.

Its fair share (Shapley value) solves a least-squares problem over all
coalitions, weighted by the Shapley kernel, whose solution must add up to what
all filters remove together. The normal equations are solved once, in exact
fractions, for every coalition at a time; a part's shares are then a weighted
sum of its removals, without rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.session import cut_lineage

#: White space that separates words, as characters to trim and as a pattern.
_SPACE, _GAP = " \t\n\x0b\f\r", "[ \\t-\\r]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that need only a text: A too short, B repetitive, C too many capitals, D symbols."""
    words = F.split(F.btrim(text, F.lit(_SPACE)), _GAP)
    empty = (F.btrim(text, F.lit(_SPACE)) == "").cast("int")  # splits into one empty word
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) - empty < 50,
        "B": (F.size(F.array_distinct(words)) - empty) * F.lit(100) < (F.size(words) - empty) * F.lit(65),
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``id``, ``part`` and a flag for each filter: those of ``text_filters`` and E, a copy of a smaller id's text.

    NULL texts and parts count as empty. A row without an id is never a copy
    and makes no other row one; rows that repeat both id and text are no copies
    of each other.
    """
    body = F.coalesce(text, F.lit(""))
    facts = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(body, 256)).alias("digest"), *(c.alias(name) for name, c in text_filters(body).items())))
    # The join has the id in its key, so a text with very many copies is spread over all tasks.
    first = facts.filter("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return facts.join(first, ["digest", "id"], "left").withColumn("E", F.col("id").isNotNull() & F.col("first").isNull()).drop("digest", "first")


def shapley_weights(n: int) -> np.ndarray:
    """For each of ``n`` filters and each coalition (a bit set) the weight of its removals in n! times the filter's share."""
    coalitions = range(1, 2**n - 1)
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in coalitions}
    has = lambda s, i: s >> i & 1
    # Unknowns: the shares, and the multiplier of the condition that they add up to the removals of all.
    rows = [[sum(kernel[s] * has(s, i) * has(s, j) for s in coalitions) for j in range(n)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * has(s, i) for s in range(2**n)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(s == 2**n - 1)) for s in range(2**n)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    scaled = [[factorial(n) * x for x in row[n + 1 :]] for row in rows[:n]]
    assert all(x.denominator == 1 for row in scaled for x in row)
    return np.array([[int(x) for x in row] for row in scaled], dtype=np.int64)


def audit_orders(failures: DataFrame, filters: Sequence[str] = "ABCDE") -> DataFrame:
    """Audit every order of ``filters`` for each ``part`` of ``failures``.

    ``failures`` has ``part``, a boolean column for each filter, and the
    booleans ``good`` and ``toxic`` (NULL: not known). The result has a row for
    each part, ``filter_order`` and ``step`` (from 1), with the counts of the
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter, but removed earlier), ``unique_fails`` (failing its filter
    alone), ``good_lost`` and ``toxic_lost``, and ``shapley``, the filter's
    removals summed over all orders.
    """
    n = len(filters)
    failed = sum((F.col(name).cast("int") * 2**i for i, name in enumerate(filters)), F.lit(0))
    tally = failures.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    sets = np.arange(2**n)
    hit = (sets[:, None] & sets[None, :] > 0).astype(np.int64)
    weights = shapley_weights(n)
    steps = [("".join(filters[i] for i in order), step, order[step], sum(1 << i for i in order[:step]))
             for order in permutations(range(n)) for step in range(n)]
    names, step, own, before = (np.array(c) for c in zip(*steps))
    after = before | 1 << own

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2**n, 3), dtype=np.int64)
        counts[rows["failed"]] = rows[["n", "good", "toxic"]]
        gone, good, toxic = (hit @ counts).T  # removals of each coalition
        removed = gone[after] - gone[before]
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": names, "step": (step + 1).astype(np.int32),
            "kept": counts[:, 0].sum() - gone[after], "removed": removed, "redundant": gone[1 << own] - removed,
            "unique_fails": counts[1 << own, 0], "good_lost": good[after] - good[before],
            "toxic_lost": toxic[after] - toxic[before], "shapley": (weights @ gone)[own]})

    # A part has at most one row for each set of failed filters.
    return tally.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``audit_orders`` of the five text filters, with ``quality`` and ``toxic`` (0 or 1) from ``labels``.

    An id that ``labels`` repeats counts as good or toxic if any of its rows says so.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(document_failures(docs, id_col, text, part).join(known, "id", "left"))
