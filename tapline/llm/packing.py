"""Best-fit packing of documents into sequences of a fixed length.

The plan is made over lengths, not documents: a histogram of piece lengths has
at most one entry for each length up to the capacity. Going from long to short,
each length's pieces go where the least room is left that still holds them.
Sequences that look alike are planned together, so the plan is a short table
that says which ranks of a length go to which sequences and at which offset.
Pieces are then ranked within their length and take their planned slots.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.vocab import piece_ids
from tapline.session import cut_lineage

CAPACITY = 4096
END_ID = 1


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Best-fit decreasing over a length histogram.

    Each row sends the ranks ``rank_from`` to ``rank_to`` (exclusive) of
    ``length`` to the sequences from ``sequence`` on, ``per`` pieces for each,
    the first of them at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    slots, opened = [], 0
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        rank, left = 0, counts[length]
        for free in [*sorted(r for r in room if r >= length), capacity]:
            per = free // length
            groups = room.pop(free, []) if free < capacity else []
            while left and (groups or free == capacity):
                if groups:
                    first, many = groups.pop()
                else:
                    first, many = opened, -(-left // per)
                    opened += many
                full = min(many, left // per)  # sequences that take as many pieces as fit
                for start, n, each in ((first, full, per), (first + full, int(full < many and left > full * per), left - full * per)):
                    if n:
                        slots.append((length, rank, rank + n * each, start, each, capacity - free))
                        rank, left = rank + n * each, left - n * each
                        room.setdefault(free - each * length, []).append((start, n))
                        first, many = start + n, many - n
                if many:
                    groups.append((first, many))
            if groups:
                room.setdefault(free, []).extend(groups)
            if not left:
                break
    return pd.DataFrame(slots, columns=["length", "rank_from", "rank_to", "sequence", "per", "offset"], dtype="int64")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, add ``end_id``, and cut what is longer than ``capacity``.

    One row per piece: the document's id, ``piece``, ``start``, ``length`` and
    ``ids_crc32``; ``part`` and ``place`` number equal lengths within a task.
    A NULL text counts as empty and gives a piece of ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, seen = piece_ids(vocabulary).text_ids, [0] * (capacity + 1)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for row, body in enumerate(batch.column(1)):
                ids = ids_of(body.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    length = len(cut) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(cut), seen[length]))
                    seen[length] += 1
            row, piece, start, length, crc, place = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)),
                 pa.array(np.full(len(row), part, dtype=np.int32)), pa.array(place)],
                ["id", "piece", "start", "length", "ids_crc32", "part", "place"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, place long").withColumnRenamed("id", id_col)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: the document's id, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place in the sequence; places have no gaps).
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary, capacity, end_id, id_col, text))
    # Ranks within a length: pieces of earlier tasks come first.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # capacity rows at most
    slots = plan_slots(histogram, capacity)
    plan = docs.sparkSession.createDataFrame(
        slots, "length long, rank_from long, rank_to long, sequence long, per long, offset long")
    ranked = pieces.join(counts.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    # The plan's size depends on the capacity, not on the number of documents.
    inside = (ranked.length == plan.length) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to"))
    nth = F.col("rank") - F.col("rank_from")
    return ranked.join(F.broadcast(plan), inside).select(
        id_col, "piece", "start", ranked.length, "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("per"))).cast("long").alias("sequence_id"),
        (F.col("offset") + (nth % F.col("per")) * ranked.length).alias("offset"),
    )
