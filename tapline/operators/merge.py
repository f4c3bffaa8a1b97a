"""Change-aware upsert of a batch into the dimension, keyed by ``id``.

Rules (default):

* a target row and a source row match when their ids are equal and not NULL;
* a matched target row is replaced whole by the source row when both change
  hashes are non-NULL and differ (``update``); otherwise it stays as it is,
  timestamp included (``unchanged``);
* a target row without a match stays (``retained``); nothing is deleted;
* a source row without a match, and every source row with a NULL id, is
  added (``insert``).

Strict rules reject source rows with a NULL id and compare hashes null-safely
(two NULLs are equal, one NULL differs).

NULL ids never enter the join, so the many rows that share "no id" cannot pile
up in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.schemas import DIMENSION_COLUMNS
from tapline.session import BROADCAST_ROW_LIMIT, cut_lineage


#: Size of the largest source that is sent to every executor.
BROADCAST_BYTES = 256 << 20


class DuplicateSourceKey(RuntimeError):
    """Raised when a non-NULL id occurs in more than one source row."""


def _packed(df: DataFrame, name: str) -> DataFrame:
    return df.select("id", F.struct(*DIMENSION_COLUMNS).alias(name))


def _changed(strict: bool) -> Column:
    t, s = F.col("t.hash_merge"), F.col("s.hash_merge")
    if strict:
        return ~t.eqNullSafe(s)
    return t.isNotNull() & s.isNotNull() & (t != s)


def keyed_source_stats(source: DataFrame) -> tuple[int, int, int]:
    """Rows with a non-NULL id, the largest number of rows sharing one id, and
    the rows' size in bytes, from one aggregation (three numbers reach the driver)."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in source.schema if f.dataType.simpleString() == "string"]
    size = reduce(add, texts, F.lit(16 * len(source.columns))).cast("long")
    per_id = source.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("size"))
    row = per_id.agg(*[F.coalesce(value, F.lit(0)) for value in (F.sum("n"), F.max("n"), F.sum("size"))]).first()
    return int(row[0]), int(row[1]), int(row[2])


def assert_unique_source(source: DataFrame) -> None:
    """Fail when a non-NULL id occurs twice in the source."""
    most = keyed_source_stats(source)[1]
    if most > 1:
        raise DuplicateSourceKey("source holds a non-NULL id in more than one row")


def merge_actions(
    target: DataFrame,
    source: DataFrame,
    strict: bool = False,
    check_source: bool = True,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    materialize: bool = True,
) -> DataFrame:
    """The merged table with an ``action`` column per row.

    Columns: the eighteen dimension columns, then ``action``. With a source
    measured at most ``broadcast_limit`` rows and ``BROADCAST_BYTES`` in size,
    the target is never shuffled: the source is broadcast to a left join and the new ids are found with a
    broadcast semi-join. Larger sources use one full outer join on ``id``.
    """
    # The source is read up to three times (key check, size check, merge):
    # materialise it once in the checkpoint folder, unless the caller already
    # did (``materialize=False``).
    source = source.select(*DIMENSION_COLUMNS)
    if materialize:
        source = cut_lineage(source)
    n_keyed, most, size = keyed_source_stats(source)
    if check_source and most > 1:
        raise DuplicateSourceKey("source holds a non-NULL id in more than one row")
    target = target.select(*DIMENSION_COLUMNS)
    t_keyed = target.where(F.col("id").isNotNull())
    s_keyed = source.where(F.col("id").isNotNull())
    null_targets = target.where(F.col("id").isNull()).withColumn("action", F.lit("retained"))
    null_sources = source.where(F.col("id").isNull()).withColumn("action", F.lit("insert"))

    action = (
        F.when(F.col("t").isNull(), F.lit("insert"))
        .when(F.col("s").isNull(), F.lit("retained"))
        .when(_changed(strict), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    row = F.when(F.col("action").isin("insert", "update"), F.col("s")).otherwise(F.col("t"))

    def finish(joined: DataFrame) -> DataFrame:
        return (
            joined.withColumn("action", action)
            .withColumn("row", row)
            .select(*[F.col(f"row.{c}").alias(c) for c in DIMENSION_COLUMNS], "action")
        )

    if n_keyed <= broadcast_limit and size <= BROADCAST_BYTES:
        src = F.broadcast(_packed(s_keyed, "s"))
        matched = finish(_packed(t_keyed, "t").join(src, "id", "left"))
        seen = t_keyed.select("id").join(F.broadcast(s_keyed.select("id")), "id", "left_semi").distinct()
        new_rows = (
            s_keyed.join(F.broadcast(seen), "id", "left_anti")
            .select(*DIMENSION_COLUMNS)
            .withColumn("action", F.lit("insert"))
        )
        merged = matched.unionByName(new_rows)
    else:
        merged = finish(_packed(t_keyed, "t").join(_packed(s_keyed, "s"), "id", "full_outer"))

    out = merged.unionByName(null_targets)
    if not strict:
        out = out.unionByName(null_sources)
    return out


def has_changes(target: DataFrame, source: DataFrame, strict: bool = False) -> bool:
    """Whether merging ``source`` would insert or update any row.

    Decided from the source side alone: a NULL-id source row (default rules)
    or a source id that is new or carries a changed hash. Only the target's
    ``id`` and ``hash_merge`` columns are read, and one row at most reaches
    the driver.
    """
    if not strict and not source.where(F.col("id").isNull()).isEmpty():
        return True
    t = target.where(F.col("id").isNotNull()).select("id", F.col("hash_merge").alias("t_hash"))
    s = source.where(F.col("id").isNotNull()).select("id", F.col("hash_merge").alias("s_hash"))
    if strict:
        changed = F.col("t_id").isNull() | ~F.col("t_hash").eqNullSafe(F.col("s_hash"))
    else:
        changed = F.col("t_id").isNull() | (
            F.col("t_hash").isNotNull() & F.col("s_hash").isNotNull() & (F.col("t_hash") != F.col("s_hash"))
        )
    joined = s.join(t.withColumn("t_id", F.col("id")), "id", "left")
    return not joined.where(changed).isEmpty()


def upsert(target: DataFrame, source: DataFrame, strict: bool = False, **kwargs) -> DataFrame:
    """The merged table: the eighteen dimension columns."""
    return merge_actions(target, source, strict=strict, **kwargs).select(*DIMENSION_COLUMNS)


def rejected_sources(source: DataFrame) -> DataFrame:
    """Source rows the strict merge rejects: those without an id."""
    return source.where(F.col("id").isNull())


def resolve_feed_conflicts(candidates: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each id among the batches of several feeds: ``(kept, lost)``.

    ``candidates`` has ``feed`` and the dimension's columns, each id once per
    feed; ``runs`` names each feed's run. The row of the newest run stays, on a
    tie that of the smallest feed name. It is taken whole: its NULLs are not
    filled from other feeds. Rows without an id all stay. ``n_feeds`` counts the
    feeds that list the id.
    """
    columns = candidates.columns
    rows = candidates.join(runs.select("feed", F.col("run_id").alias("_run")), "feed")
    same = Window.partitionBy("id")  # at most one row for each feed
    ranked = rows.where(F.col("id").isNotNull()).select(
        *columns, F.count("*").over(same).alias("n_feeds"),
        F.row_number().over(same.orderBy(F.desc("_run"), "feed")).alias("_place"))
    without_id = rows.where(F.col("id").isNull()).select(*columns, F.lit(1).cast("long").alias("n_feeds"))
    kept = ranked.where("_place = 1").drop("_place").unionByName(without_id)
    return kept, ranked.where("_place > 1").drop("_place")
