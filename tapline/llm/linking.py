"""Links between similar members of groups, however large a group is.

A group is searched outwards from its members: one member is compared with all
that nothing has reached yet, then those it reached are, and so on. The result
is one link per member, not one per pair, and the work falls as soon as members
turn out to belong together.

Groups of more than ``block`` members are dealt out to several tasks. All parts
of such a group hold one common member, its pivot, which joins what is similar
across parts. The members that the pivot's component did not reach then visit
every part, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.session import cut_lineage

BLOCK = 4096


class Judge(Protocol):
    """Compares members of one group, which are given to its constructor as an array."""

    def like(self, one: int, others: np.ndarray) -> np.ndarray:
        """For each of ``others`` whether it is similar to ``one``."""


def groups(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[np.ndarray]]:
    """Cut batches sorted by the first of ``columns`` into one list of arrays for each of its values."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        arrays = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
        if held is not None:
            arrays = [np.concatenate(pair) for pair in zip(held, arrays)]
        cuts = [0, *(np.flatnonzero(arrays[0][1:] != arrays[0][:-1]) + 1)]
        for a, b in zip(cuts, cuts[1:]):
            yield [x[a:b] for x in arrays]
        held = [x[cuts[-1] :] for x in arrays]
    if held is not None:
        yield held


def reach(judge: Judge, n: int) -> np.ndarray:
    """For each of ``n`` members the first member of its connected component."""
    root, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        seed, rest = rest[0], rest[1:]
        root[seed], frontier = seed, [seed]
        while frontier and len(rest):
            hit = judge.like(frontier.pop(), rest)
            root[rest[hit]] = seed
            frontier.extend(rest[hit])
            rest = rest[~hit]
    return root


def _to_batches(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def link_groups(members: DataFrame, bodies: DataFrame, judge: Callable[[np.ndarray], Judge], block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect what is similar within each group.

    ``members`` has ``key`` (long) and ``id`` (long), ``bodies`` has ``id`` and
    ``body``, what ``judge`` compares. Members may be in many groups.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).filter("n > 1")
    placed = (
        members.join(sizes, "key").withColumn("parts", F.ceil(F.col("n") / block).cast("int"))
        .select("key", "id", "parts", F.expr("pmod(xxhash64(id), parts)").cast("int").alias("part"), (F.col("id") == F.col("pivot")).alias("pivot"))
    )
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = placed.filter("parts = 1 or not pivot").unionByName(
        placed.filter("parts > 1 and pivot").withColumn("part", every))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "part", "parts", "a", "b", "stray"]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        out = []
        for _, key, part, parts, pivot, ids, body in groups(batches, "group", "key", "part", "parts", "pivot", "id", "body"):
            if len(ids) > 1 or parts[0] > 1:
                root = reach(judge(body), len(ids))
                main = root[np.flatnonzero(pivot)[:1]] if parts[0] > 1 else root[:1]
                keep = np.flatnonzero((root != np.arange(len(ids))) | (parts > 1))
                out += zip(key[keep], part[keep], parts[keep], ids[keep], ids[root[keep]], (root != main)[keep] & (parts > 1)[keep])
            if len(out) > 10_000:
                yield from _to_batches(out, names, types)
                out = []
        yield from _to_batches(out, names, types)

    group = F.when(F.col("parts") > 1, F.xxhash64("key", "part")).otherwise(F.col("key"))
    ready = dealt.withColumn("group", group).join(bodies, "id").repartition("group").sortWithinPartitions("group", "id")
    found = cut_lineage(ready.select("group", "key", "part", "parts", "pivot", "id", "body").mapInArrow(
        connect, "key long, part int, parts int, a long, b long, stray boolean"))
    links = found.filter("a <> b").select("a", "b")
    strays = found.filter("stray")
    if strays.isEmpty():
        return links

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, root, visits, body in groups(batches, "group", "id", "root", "visits", "body"):
            guests, own, out = np.flatnonzero(visits), np.flatnonzero(~visits), []
            if len(guests) and len(own):
                judged = judge(body)
                for guest in guests:
                    out += [(ids[guest], other) for other in np.unique(root[own[judged.like(guest, own)]])]
            yield from _to_batches(out, ["a", "b"], [pa.int64(), pa.int64()])

    # Guests come in turns of about one block, so that no task holds all of them at once.
    turns = strays.groupBy("key").agg(F.ceil(F.count("*") / block).alias("turns"))
    guests = strays.join(turns, "key").withColumn("turn", F.expr("pmod(xxhash64(a), turns)")).select(
        "key", "turn", every.alias("part"), F.col("a").alias("id"), F.col("b").alias("root"), F.lit(True).alias("visits"))
    hosts = found.filter("parts > 1").join(turns, "key").select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"), "part",
        F.col("a").alias("id"), F.col("b").alias("root"), F.lit(False).alias("visits"))
    meet = guests.unionByName(hosts).withColumn("group", F.xxhash64("key", "part", "turn")).join(bodies, "id")
    meet = meet.repartition("group").sortWithinPartitions("group", "id").select("group", "id", "root", "visits", "body")
    return links.unionByName(meet.mapInArrow(visit, "a long, b long").filter("a <> b"))
