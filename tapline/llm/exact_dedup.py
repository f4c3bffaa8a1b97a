"""Exact de-duplication by sorting texts.

Equal texts become neighbours in one sorted order: sampled splitters cut the
order into ranges, each range is sorted (spilling to disk where it must), and a
text is compared in full with the one before it. The sort key starts with the
text's first characters and its SHA-256, so that splitters stay small however
long texts are, and ends with the document's id, so that a text with very many
copies spreads over several ranges. Runs that touch the edge of a range, at most
two for each, are joined afterwards.

A NULL text counts as empty. Rows without an id can belong to a group, but are
named as the one to keep only where no other row has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.session import cut_lineage

HEAD_CHARS = 16


def _keyed(docs: DataFrame, text: str) -> tuple[DataFrame, list[str]]:
    """Add the bounded part of the sort key, the first characters and the SHA-256, under names that are free."""
    free = "_" * max(map(len, docs.columns))
    names = [f"{free}head", f"{free}digest"]
    return docs.withColumns({
        names[0]: F.left(F.coalesce(text, F.lit("")), F.lit(HEAD_CHARS)),
        names[1]: F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)),
    }), names


def _opens_run(texts: pa.Array, before: pa.Scalar | None) -> np.ndarray:
    """For each text of a sorted batch whether it differs from the one before it."""
    new = np.ones(len(texts), dtype=bool)
    if len(texts) > 1:
        new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
    if before is not None and len(texts):
        new[0] = texts[0].as_py() != before.as_py()
    return new


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``, dropped ones too: its id, the id of the row
    that stays (``keep_id``), ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` is ``smallest`` or ``largest`` and says which id of equal texts
    stays; of repeated rows with that id one is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest")
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    rows, key = _keyed(docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")), "text")
    rows = rows.repartitionByRange(*key, order).sortWithinPartitions(*key, order)
    id_type = rows.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, opens, last = [], [], [], None
        for batch in batches:
            if batch.num_rows:
                texts = batch.column("text")
                opens.append(_opens_run(texts, last))
                last = pa.scalar(texts[-1].as_py())
                copied = batch.select(["id", key[1]]).take(np.arange(batch.num_rows))  # lets go of the batch and its texts
                ids.append(copied.column(0))
                digests.append(copied.column(1))
        if not ids:
            return
        new = np.concatenate(opens)
        run = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        ids = pa.chunked_array(ids)
        yield from pa.table({
            "id": ids,
            "keep": ids.take(pa.array(starts[run])),
            "size": np.bincount(run)[run],
            "first": new,
            "digest": pa.chunked_array(digests),
            "edge": (run == 0) | (run == run[-1]),
            "part": np.full(len(run), TaskContext.get().partitionId(), dtype=np.int32),
        }).to_batches(10_000)

    runs = cut_lineage(rows.select("id", "text", key[1]).mapInArrow(
        compare, f"id {id_type}, keep {id_type}, size long, first boolean, digest binary, edge boolean, part int"))
    # At most two runs for each range reach its edge, so this side is bounded by the number of ranges.
    whole = (
        runs.filter("edge and first").groupBy(F.col("digest").alias("whole_digest"))
        .agg(F.min_by("keep", "part").alias("whole_keep"), F.sum("size").alias("whole_size"), F.min("part").alias("whole_part"))
    )
    joined = runs.join(F.broadcast(whole), F.col("edge") & (F.col("digest") == F.col("whole_digest")), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("edge"), F.col("whole_keep")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("whole_part") == F.col("part"), F.lit(True))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose text a row with a smaller id has too.

    All columns stay as they are. Copies that meet in one batch are dropped
    before the shuffle, so a text that very many rows share travels only once
    for each batch. Texts are dealt out by their key and sorted within each
    task: equal ones only have to meet, and splitters for one order over all
    tasks would take a further pass over every text.
    """
    columns, schema = docs.columns, docs.schema
    at, id_at = columns.index(text), columns.index(id_col)

    def smallest_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pa.table({
                "digest": batch.column(len(columns) + 1), "id": batch.column(id_at), "row": np.arange(batch.num_rows),
            }).sort_by([("digest", "ascending"), ("id", "ascending")])
            new = _opens_run(order["digest"].combine_chunks(), None)
            yield batch.take(order["row"].filter(pa.array(new)).combine_chunks().sort() if len(new) else order["row"])

    def first_of_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                texts = pc.fill_null(batch.column(at), "")
                new = _opens_run(texts, last)
                last = pa.scalar(texts[-1].as_py())
                yield batch.select(range(len(columns))).filter(pa.array(new))

    rows, key = _keyed(docs, text)
    rows = rows.mapInArrow(smallest_of_batch, rows.schema)
    rows = rows.repartition(*key).sortWithinPartitions(*key, F.col(id_col).asc_nulls_last())
    return rows.mapInArrow(first_of_run, schema)
