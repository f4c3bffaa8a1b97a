"""Rebuild job: the dimension and the aggregate from all landed runs.

For the case that both tables are lost. Gated batches are stored a few
days at a time, so a stopped rebuild goes on where it was. What the tables would
have held after each day is then derived in one pass from the changes of every
id, instead of writing both tables once per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators import runs as R
from tapline.plans import gold, silver
from tapline.schemas import DIMENSION_SCHEMA, LOCATION_KEYS
from tapline.session import cut_lineage
from tapline.sources.tables import VersionedTable


def _changes(steps: DataFrame) -> DataFrame:
    """The steps' rows that an initially empty dimension takes over: ``action``
    (``insert`` or ``update``), and the location groups that the row leaves
    (``old``) and joins (``new``), NULL where it is not trusted."""
    by_id = Window.partitionBy("id").orderBy("step")
    trusted = F.coalesce(F.col("has_proper_encoding") & F.col("has_address"), F.lit(False))
    rows = steps.select("step", "id", "hash_merge", F.when(trusted, F.struct(*LOCATION_KEYS)).alias("new"))
    # An id's row in the dimension always carries the hash of its last step.
    keyed = rows.where("id is not null").withColumns({"before": F.lag("hash_merge").over(by_id), "old": F.lag("new").over(by_id)})
    taken = keyed.where("before is null or before <> hash_merge").withColumn("action", F.expr("if(before is null, 'insert', 'update')"))
    without_id = rows.where("id is null").withColumns({"old": F.lit(None).cast(rows.schema["new"].dataType), "action": F.lit("insert")})
    return taken.drop("before").unionByName(without_id).drop("hash_merge")


def _locations(changes: DataFrame) -> DataFrame:
    """Per step: by how much the number of location groups (``locations``) and of
    those among them without any id (``empty``) changes."""
    def moved(group: str, by: int) -> Column:
        return F.struct(F.col(group).alias("place"), F.lit(by).alias("rows"), F.when(F.col("id").isNotNull(), by).otherwise(0).alias("ids"))

    moves = changes.select("step", F.explode(F.array(moved("new", 1), moved("old", -1))).alias("m")).select("step", "m.*").where("place is not null")
    so_far = Window.partitionBy("place").orderBy("step")  # one row per step at most
    held = moves.groupBy("place", "step").agg(F.sum("rows").alias("rows"), F.sum("ids").alias("ids")).select(
        "place", "step", F.sum("rows").over(so_far).alias("rows"), F.sum("ids").over(so_far).alias("ids"))
    states = held.select("place", "step", F.expr("int(rows > 0)").alias("locations"), F.expr("int(rows > 0 and ids = 0)").alias("empty"))
    return states.select("step", *[(F.col(c) - F.lag(c, 1, 0).over(so_far)).alias(c) for c in ("locations", "empty")]).groupBy("step").agg(
        F.sum("locations").alias("locations"), F.sum("empty").alias("empty"))


def daily_report(steps: DataFrame, selected: DataFrame) -> DataFrame:
    """Per day of the ``selected`` runs: passed and failed feeds, rows inserted and
    updated, and the size of both tables afterwards. ``published`` tells whether
    the day's aggregate passes its gates: it has rows, and none with a count of 0.
    """
    changes = cut_lineage(_changes(steps))
    days = selected.groupBy("ingestion_date").agg(F.count("*").alias("feeds")).withColumn("step", F.unix_date("ingestion_date"))
    passed = steps.groupBy("step").agg(F.count_distinct("feed").alias("passed_feeds"))
    loaded = changes.groupBy("step").agg(
        F.count_if(F.col("action") == "insert").alias("inserted"), F.count_if(F.col("action") == "update").alias("updated"))
    known = days.join(passed, "step", "left").join(loaded, "step", "left").join(_locations(changes), "step", "left").na.fill(0)
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    return known.select(
        "ingestion_date", "passed_feeds", (F.col("feeds") - F.col("passed_feeds")).alias("failed_feeds"), "inserted", "updated",
        F.sum("inserted").over(so_far).alias("dimension_rows"), F.sum("locations").over(so_far).alias("locations"),
        ((F.sum("locations").over(so_far) > 0) & (F.sum("empty").over(so_far) == 0)).alias("published"))


def rebuild(
    spark: SparkSession, pages: DataFrame, markers: DataFrame, dimension: VersionedTable, aggregate: VersionedTable, folder: str
) -> DataFrame:
    """Write both tables anew and return the report by day.

    The aggregate is that of the last day whose gates pass; without one it is not
    written. ``folder`` keeps the days' gated batches: started again with the same
    folder, a stopped rebuild goes on with the days that are missing.
    """
    selected = cut_lineage(R.latest_run_per_day(markers))
    steps = silver.stored_steps(spark, pages, selected, folder)
    silver.assert_unique_per_step(steps)
    report = cut_lineage(daily_report(steps, selected))
    nothing = spark.createDataFrame([], DIMENSION_SCHEMA)
    dimension.write(silver.merge_steps(nothing, steps.drop("feed")))
    last = report.where("published").agg(F.max("ingestion_date")).first()[0]
    if last is not None:
        until = silver.merge_steps(nothing, steps.drop("feed").where(F.col("step") <= F.unix_date(F.lit(last))))
        newest = steps.where(F.col("step") <= F.unix_date(F.lit(last))).agg(F.max("ingestion_timestamp")).first()[0]
        gold.publish(until, F.lit(newest), store=aggregate)
    return report
