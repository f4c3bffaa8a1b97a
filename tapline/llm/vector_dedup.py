"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned on a sample turn directions into codes whose bits follow the
data as closely as signs can. Each table indexes a stretch of the code; vectors
that share an entry are compared by half of their codes, and what is close falls
into one cluster. Within a cluster the original vectors alone decide.

A table entry that very many vectors share is dealt out to several tasks, which
together find all that is close in it. A large cluster is measured from its centre:
members within half the wanted angle of it are all similar to each other, so
they are counted without comparing them; only the others visit every part.

Equal directions are merged first, so copies cost nothing further. The chance to
miss a lone pair is about 4 % at a cosine of 0.95 and 0.1 % at 0.98. Links within
a cluster are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.linking import groups, link_groups, reach
from tapline.operators.components import components
from tapline.session import cut_lineage, join_small

#: Vectors that the rotations are learned on, at most.
SAMPLE = 10_000
BITS, TABLES = 256, 16
#: Hexadecimal digits of the code that make up a table's key.
DIGITS = 3
#: Bits of 128 that may differ: over four standard deviations beyond the mean at a cosine of 0.95.
FAR = 28
BLOCK = 2048
#: Members of a small group, whose pairs are all looked at together.
FEW = 24
_CODES = ["c0", "c1", "c2", "c3"]


def unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are usable vectors of ``size`` numbers, and their directions in double precision."""
    lists = column.cast(pa.large_list(pa.float64()))
    usable = pc.fill_null(pc.equal(pc.list_value_length(lists), size), False)
    rows = lists.filter(usable).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = usable.to_numpy(zero_copy_only=False).copy()
    most = np.abs(rows).max(axis=1, initial=0)
    right = np.isfinite(most) & (most > 0)
    usable[usable] = right
    rows = rows[right] / most[right, None]
    return usable, rows / np.linalg.norm(rows, axis=1)[:, None] + 0.0


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 13) -> np.ndarray:
    """Directions, one for each bit, whose signs lie closest to the sample's rotated vectors."""
    size = sample.shape[1]
    axes = np.linalg.eigh(sample.T @ sample)[1]
    own, rng, out = sample @ axes, np.random.default_rng(seed), []
    for _ in range(-(-bits // size)):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(own.T @ np.sign(own @ turn))
            turn = left @ right
        out.append(axes @ turn)
    return np.concatenate(out, axis=1)[:, :bits]


def _digests(units: np.ndarray) -> list[bytes]:
    return [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in units]


def _codes(rows: DataFrame, size: int, turns: np.ndarray) -> DataFrame:
    """``id``, a digest of the direction and its code; NULL where there is no direction."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, units = unit_vectors(batch.column("vector"), size)
            at = pa.array(np.where(usable, np.cumsum(usable) - 1, 0), mask=~usable)
            bits = np.packbits(units @ turns > 0, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(_digests(units), pa.binary()).take(at), *(pa.array(np.ascontiguousarray(c)).take(at) for c in bits.T)],
                ["id", "digest", *_CODES])

    return rows.mapInArrow(code, "id long, digest binary, " + ", ".join(f"{c} long" for c in _CODES))


def _close(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ other).sum(axis=-1) <= FAR


class _CodeJudge:
    def __init__(self, codes: np.ndarray):
        self.codes = codes

    def like(self, one: int, others: np.ndarray) -> np.ndarray:
        return _close(self.codes[others], self.codes[one])


class _BodyJudge(_CodeJudge):
    """Compares codes given as bytes."""

    def __init__(self, bodies: np.ndarray):
        super().__init__(np.frombuffer(b"".join(bodies), dtype=np.uint64).reshape(len(bodies), -1))


def _table_links(classes: DataFrame, block: int) -> DataFrame:
    """Links ``a``, ``b`` between vectors that share a table entry and have close codes."""
    code = F.concat(*[F.lpad(F.hex(c), BITS // 4 // len(_CODES), "0") for c in _CODES])
    start = F.col("table") * (BITS // 4 // TABLES) + 1
    entries = classes.select("id", "c0", "c1", code.alias("code"), F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))).alias("table"))
    entries = entries.select("id", "c0", "c1", F.xxhash64("table", F.substring(F.concat("code", "code"), start, F.lit(DIGITS))).alias("key"))
    hot = cut_lineage(entries.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > block))
    links = []
    if not hot.isEmpty():
        shared = join_small(entries, hot, "key", "left_semi").select("key", "id")
        bodies = classes.select("id", F.unhex(F.substring(code, 1, BITS // 8)).alias("body"))
        links.append(link_groups(shared, bodies, _BodyJudge, block))
        entries = join_small(entries, hot, "key", "left_anti")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, "key"):
            key, ids, *codes = (batch.column(c).to_numpy() for c in ("key", "id", "c0", "c1"))
            codes = np.stack(codes, axis=1).view(np.uint64)
            opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sizes = np.diff(np.append(opens, len(key)))
            few = np.flatnonzero(np.repeat(sizes <= FEW, sizes))
            a, b = [], []
            for step in range(1, FEW):  # all pairs of small groups at once
                one, other = few[:-step], few[step:]
                same = key[one] == key[other]
                one, other = one[same], other[same]
                hit = _close(codes[one], codes[other])
                a.append(ids[one[hit]])
                b.append(ids[other[hit]])
            for first, size in zip(opens[sizes > FEW], sizes[sizes > FEW]):
                root = reach(_CodeJudge(codes[first : first + size]), size)
                a.append(ids[first : first + size])
                b.append(ids[first + root])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    links.append(entries.select("key", "id", "c0", "c1").repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long"))
    return reduce(DataFrame.unionByName, links)


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no value of ``column`` goes on in the next one."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        key = batch.column(column).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


class _Links:
    """Which members are linked, as a matrix; ``reach`` walks it."""

    def __init__(self, linked: np.ndarray):
        self.linked = linked

    def like(self, one: int, others: np.ndarray) -> np.ndarray:
        return self.linked[one, others]


def _compare(members: DataFrame, size: int, cosine: float) -> DataFrame:
    """Compare the vectors of each ``cell``: all with each other, or its guests with its hosts where it has guests.

    One row for each vector and cell: its id and digest, ``n`` (how many it is
    linked with, without those that another cell counts) and ``root``, an id
    that it is linked with, directly or through others.
    """
    columns = ["cell", "id", "copies", "guest", "core", "digest", "unit"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, *columns):
            first = np.append(True, (cell[5][1:] != cell[5][:-1]) | (cell[3][1:] != cell[3][:-1]))  # repeated rows
            _, ids, copies, guest, core, digests, units = (c[first] for c in cell)
            units = np.concatenate(units).reshape(-1, size)
            near = units @ units.T >= cosine
            np.fill_diagonal(near, False)
            if guest.any():
                near &= (guest[:, None] != guest[None, :]) & (digests[:, None] != digests[None, :])
                # Guests are hosts elsewhere: as guests they count the core, as hosts they count guests.
                n = np.where(guest, near @ (copies * (core & ~guest)), near @ (copies * guest))
            else:
                n = near @ copies
            root = reach(_Links(near), len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(digests, pa.binary()), pa.array(n), pa.array(ids[root])], ["id", "digest", "n", "root"])

    rows = members.select(*columns).repartition("cell").sortWithinPartitions("cell", "id", "digest", "guest")
    return rows.mapInArrow(compare, "id long, digest binary, n long, root long")


def _dot(a: str, b: str) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _large_clusters(members: DataFrame, size: int, cosine: float, block: int) -> DataFrame:
    """The rows that ``_compare`` gives, for clusters too large for one task."""
    centre = members.groupBy("key").agg(F.array(*[F.avg(F.col("unit")[i]) for i in range(size)]).alias("centre"))
    least = float(np.sqrt((1 + cosine) / 2)) + 1e-9  # cosine of half the angle
    members = cut_lineage(
        join_small(members, centre, "key", row_limit=(16 << 20) // (8 * size))
        .withColumn("core", _dot("unit", "centre") >= F.sqrt(_dot("centre", "centre")) * least).drop("centre"))
    sums = members.groupBy("key").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("inside"), F.min(F.when(F.col("core"), F.col("id"))).alias("pivot"),
        F.ceil(F.count("*") * 2 / block).alias("parts"), F.ceil(F.count_if(~F.col("core")) * 2 / block).alias("visits"))
    members = join_small(members, sums, "key")
    sure = members.select(
        "id", "digest", F.when(F.col("core"), F.col("inside") - F.col("copies")).otherwise(0).alias("n"),
        F.when(F.col("core"), F.col("pivot")).otherwise(F.col("id")).alias("root"))
    own = lambda parts: F.pmod(F.xxhash64("digest"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    hosts = members.filter("visits > 0").withColumns({"guest": F.lit(False), "part": own("parts")}).withColumn("visit", every("visits"))
    guests = members.filter("not core").withColumns({"guest": F.lit(True), "visit": own("visits")}).withColumn("part", every("parts"))
    cells = hosts.unionByName(guests).withColumn("cell", F.xxhash64("key", "part", "visit"))
    return sure.unionByName(_compare(cells, size, cosine))


def _sample(rows: DataFrame, limit: int) -> tuple[int, np.ndarray]:
    """The usual length of vectors, and the directions of a fixed choice of them."""
    found = rows.filter("id is not null and vector is not null").orderBy(F.xxhash64("id")).limit(limit).select("vector").toArrow()
    column = found["vector"].combine_chunks()
    sizes = np.bincount(pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64), minlength=2)
    size = int(sizes[1:].argmax()) + 1
    return size, unit_vectors(column, size)[1]


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", column: str = "embedding", block: int = BLOCK, sample: int = SAMPLE) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more; the tables are laid out for 0.95 and above.

    One row per row of ``vectors``: the id, ``n_links`` (other vectors linked
    with it directly), ``component_id`` (smallest id that links lead to, itself
    included) and ``kept`` (whether it is that one).

    A vector that is NULL, zero, or holds a NULL or non-finite number is linked
    with nothing; so is one whose length is not the usual one, or without an id.
    Rows that share an id are vectors of their own within one component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(column).alias("vector"))
    size, known = _sample(rows, sample)
    codes = cut_lineage(_codes(rows, size, learn_rotations(known, BITS)))
    classes = cut_lineage(codes.filter("digest is not null and id is not null").groupBy("digest", *_CODES).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))
    near = components(_table_links(classes, block))
    heads = near.select(F.col("component").alias("key")).distinct()
    clusters = near.select(F.col("component").alias("key"), "id").unionByName(heads.select("key", F.col("key").alias("id")))

    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, units = unit_vectors(batch.column("vector"), size)
            batch = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("id"), pa.array(_digests(units), pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, units.size + 1, size, dtype=np.int32), units.ravel())], ["key", "id", "digest", "unit"])

    units = rows.join(clusters, "id").select("key", "id", "vector").mapInArrow(directions, "key long, id long, digest binary, unit array<double>")
    members = units.join(classes.select("id", "digest", "copies"), ["id", "digest"]).withColumns({"guest": F.lit(False), "core": F.lit(False)})
    large = cut_lineage(clusters.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > block).select("key"))
    if large.isEmpty():
        found = _compare(members.withColumn("cell", F.col("key")), size, cosine)
    else:
        members = cut_lineage(members)
        found = _compare(join_small(members, large, "key", "left_anti").withColumn("cell", F.col("key")), size, cosine).unionByName(
            _large_clusters(join_small(members, large, "key", "left_semi"), size, cosine, block))
    found = cut_lineage(found)
    links = found.groupBy("digest").agg(F.sum("n").alias("n"))
    linked = components(found.select("id", "root"))
    named = classes.join(links, "digest", "left").join(linked, "id", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    own = F.col("id").isNotNull()
    component = F.when(own, F.coalesce("component", "id"))
    return codes.select("id", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
