"""Shards that all hold the same mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked; a row's rank as a
fraction of its source's size says where in the whole order it stands. Sorting
by that fraction interleaves the sources in proportion, so that any stretch of
the order, and therefore every shard, matches the mixture. Each source starts at
a step of its own below its first rank, so that the rows of many small sources
spread over all shards instead of meeting in the middle.

Ranks come from counts: rows fall into a fixed number of hash buckets, running
totals of the buckets' counts give each bucket's first rank, and only rows of
one bucket are sorted together. A source with most of the rows is thus spread
over all buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[Column]) -> DataFrame:
    """Add ``rank``, from 0 in each group by bucket and then ``order``, and the group's size ``total``."""
    rows = rows.withColumn("_bucket", bucket)
    key = [*group, "_bucket"]
    counts = rows.groupBy(*key).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({
        "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
        "total": F.sum("_n").over(Window.partitionBy(*group)),
    }).drop("_n")
    local = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_local", local).join(counts, key)
        .withColumn("rank", F.col("_before") + F.col("_local") - 1)
        .drop("_bucket", "_before", "_local")
    )


def mixed_shards(rows: DataFrame, shards: int, source: str = "source", id_col: str = "doc_id", seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to ``rows``.

    Columns of these names are replaced, all others stay as they are. Shards differ by one row at most. NULL is a source of its own. Rows with
    equal ids keep separate slots. Pass only the columns that the result needs:
    they travel with each row.
    """
    own_id = F.col("_row")[id_col]
    taken = rows.select(F.struct("*").alias("_row")).withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col("_row")[source].cast("string")), F.lit("")),
        "_shuffle": F.xxhash64(F.lit(seed), own_id),
    })
    spread = F.shiftrightunsigned("_shuffle", 11) / F.lit(float(2**53))
    taken = _ranked(taken, ["_source"], F.floor(spread * buckets), [F.col("_shuffle"), own_id])
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_source")), 11) / F.lit(float(2**53))
    taken = taken.withColumn("_place", (F.col("rank") + start) / F.col("total")).drop("rank", "total").withColumn("_all", F.lit(0))
    taken = _ranked(taken, ["_all"], F.floor(F.col("_place") * buckets), [F.col("_place"), F.col("_source"), F.col("_shuffle"), own_id])
    shard = F.expr(f"(rank * {shards}) div total")
    slot = F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")
    kept = [F.col("_row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return taken.withColumn("shard", shard.cast("int")).select(*kept, "shard", slot.alias("slot"))
