"""What ordered merge steps change in the dimension: rows, fields and location counts.

All three follow from one log of replaced and inserted rows. It is derived per id
from the steps that hold it, so the dimension is not built anew for each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.aggregate import count_by_location, filter_trusted
from tapline.schemas import BUSINESS_COLUMNS, DIMENSION_COLUMNS, LOCATION_KEYS


def row_changes(target: DataFrame, steps: DataFrame) -> DataFrame:
    """Every dimension row with an id that merging ``steps`` in order inserts or replaces.

    Columns: ``feed`` and ``step`` of the row that brought the change, ``id``, and
    the rows ``old`` (NULL for an insert) and ``new``. Of ids that ``target``
    repeats, each replaced row is listed. Rows without an id are only ever added and
    are left out.
    """
    by_id = Window.partitionBy("id").orderBy("step")  # an id occurs once in a step
    rows = steps.where("id is not null").select("feed", "step", "id", F.struct(*DIMENSION_COLUMNS).alias("new"))
    # Once a step held an id, its row carries that step's hash. A row that repeats
    # the hash changes nothing, although its NULLs may be '' in the row that stays.
    differs = F.col("last_hash").isNull() | (F.col("last_hash") != F.col("new.hash_merge"))
    starts = rows.withColumn("last_hash", F.lag("new.hash_merge").over(by_id)).where(differs).drop("last_hash").withColumns(
        {"before": F.lag("new").over(by_id), "n": F.row_number().over(by_id)})
    stored = target.where("id is not null").select("id", F.struct(*DIMENSION_COLUMNS).alias("t"))
    stays = F.col("t.hash_merge") == F.when(F.col("n") == 1, F.col("new.hash_merge")).otherwise(F.col("before.hash_merge"))
    old = F.when((F.col("n") == 1) | ((F.col("n") == 2) & stays), F.coalesce("t", "before")).otherwise(F.col("before"))
    changed = F.col("t").isNull() | (F.col("t.hash_merge").isNotNull() & ~((F.col("n") == 1) & stays))
    return starts.join(stored, "id", "left").where(changed).select("feed", "step", "id", old.alias("old"), "new")


def field_changes(changes: DataFrame) -> DataFrame:
    """One row per business column whose value a replaced row changed, as text: ``field``, ``old_value``, ``new_value``.

    Values are compared in the text form that the change hash uses, but NULL differs from ``''``.
    """
    fields = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(f"new.{c}").cast("string").alias("new_value"))
        for c in BUSINESS_COLUMNS])
    differing = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return changes.where("old is not null").select("feed", "step", "id", F.inline(differing))


def _place(row: str) -> Column:
    """The location that a row counts for, NULL when it is not trusted."""
    trusted = F.col(f"{row}.has_proper_encoding") & F.col(f"{row}.has_address")
    return F.when(trusted, F.struct(*[F.col(f"{row}.{k}").alias(k) for k in LOCATION_KEYS]))


def count_changes(target: DataFrame, changes: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per step and location whose number of distinct trusted ids changes: ``count_before`` and ``count_after``.

    ``counts`` is the location aggregate of ``target``; without it, it is computed.
    Only ids that ``changes`` names are looked at again.
    """
    counts = counts if counts is not None else count_by_location(filter_trusted(target))
    moves = changes.select("id", "step", F.explode(F.array(
        F.struct(_place("new").alias("place"), F.lit(1).alias("n")), F.struct(_place("old").alias("place"), F.lit(-1).alias("n")))).alias("m"))
    # The stored rows of changed ids come before all steps. An insert has none, a repeated id several.
    stored = target.join(changes.select("id").distinct(), "id", "left_semi").select("id", F.struct(*DIMENSION_COLUMNS).alias("row")).select(
        "id", F.lit(None).cast("int").alias("step"), _place("row").alias("place"), F.lit(1).alias("n"))
    held = moves.select("id", "step", "m.place", "m.n").unionByName(stored).where("place is not null").groupBy("place", "id", "step").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("place", "id").orderBy(F.asc_nulls_first("step"))  # a row for each step at most
    states = held.select("place", "id", "step", (F.sum("n").over(so_far) > 0).cast("int").alias("counted"))
    turns = states.withColumn("n", F.col("counted") - F.lag("counted", 1, 0).over(so_far))
    moved = turns.where("step is not null and n <> 0").groupBy("place", "step").agg(F.sum("n").alias("n")).select("place.*", "step", "n")
    before = counts.select(*LOCATION_KEYS, F.lit(None).cast("int").alias("step"), F.col("brewery_count").alias("n"))
    by_place = Window.partitionBy(*LOCATION_KEYS).orderBy(F.asc_nulls_first("step"))
    after = before.unionByName(moved).withColumn("count_after", F.sum("n").over(by_place))
    return after.where("step is not null and n <> 0").select(
        "step", *LOCATION_KEYS, (F.col("count_after") - F.col("n")).alias("count_before"), "count_after")


def apply_count_changes(counts: DataFrame, changed: DataFrame) -> DataFrame:
    """The aggregate ``counts`` after one step's ``count_changes``.

    ``changed`` has the location, ``count_after`` and ``last_update``. Other
    locations keep their row; one that no longer counts any id goes.
    """
    newest = counts.select(*LOCATION_KEYS, F.lit(0).alias("turn"), "brewery_count", "last_update").unionByName(
        changed.select(*LOCATION_KEYS, F.lit(1).alias("turn"), F.col("count_after").alias("brewery_count"), "last_update"))
    rows = newest.groupBy(*LOCATION_KEYS).agg(F.max(F.struct("turn", "brewery_count", "last_update")).alias("r"))
    return rows.where("r.turn = 0 or r.brewery_count > 0").select(*LOCATION_KEYS, "r.brewery_count", "r.last_update")


def differing_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose rows differ between two states of the dimension, repeated rows counted each.

    ``effect`` is ``removed`` when ``after`` lacks the id, else ``changed``;
    ``hash_before`` and ``hash_after`` are the id's greatest change hashes.
    """
    sides = before.select(*DIMENSION_COLUMNS, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*DIMENSION_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("a")))
    rows = sides.where("id is not null").groupBy(*DIMENSION_COLUMNS).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    ids = rows.groupBy("id").agg(
        F.bool_or(F.col("a") != F.col("b")).alias("differs"), F.sum("a").alias("left"),
        F.max(F.when(F.col("b") > 0, F.col("hash_merge"))).alias("hash_before"), F.max(F.when(F.col("a") > 0, F.col("hash_merge"))).alias("hash_after"))
    return ids.where("differs").select("id", F.when(F.col("left") == 0, "removed").otherwise("changed").alias("effect"), "hash_before", "hash_after")
