"""Jobs that follow the dimension from day to day: change feeds, counts kept current, and withdrawn days."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import changes as C
from tapline.operators import runs as R
from tapline.operators.aggregate import count_by_location, filter_trusted
from tapline.operators.quality import GateFailed
from tapline.plans import gold, silver
from tapline.schemas import LOCATION_KEYS, RUN_KEY
from tapline.session import cut_lineage, join_small
from tapline.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def _day(step: str = "step") -> Column:
    return F.date_from_unix_date(step).alias("ingestion_date")


def daily_changes(spark: SparkSession, pages: DataFrame, runs: DataFrame, target: DataFrame, folder: str) -> DataFrame:
    """``row_changes`` of loading the selected ``runs`` day by day; ``folder`` keeps the days' batches."""
    steps = silver.stored_steps(spark, pages, runs, folder)
    silver.assert_unique_per_step(steps)
    return cut_lineage(C.row_changes(target, steps))


def changed_fields(spark: SparkSession, pages: DataFrame, markers: DataFrame, target: DataFrame, folder: str) -> DataFrame:
    """Which field of which venue changed on which day, from what to what, and the run that brought it."""
    runs = cut_lineage(R.latest_run_per_day(markers).select(*RUN_KEY))
    fields = C.field_changes(daily_changes(spark, pages, runs, target, folder)).withColumn("ingestion_date", _day())
    return join_small(fields, runs, ["feed", "ingestion_date"]).select(*RUN_KEY, "id", "field", "old_value", "new_value")


def keep_counts(spark: SparkSession, pages: DataFrame, markers: DataFrame, target: DataFrame, aggregate: VersionedTable, folder: str) -> DataFrame:
    """Bring the location aggregate up to date after each day's load and return every count that changed.

    Each day becomes a version of ``aggregate``, numbered by its date, in which
    only the locations that the day touched have a new row. Days written by an
    earlier call are not written again.
    """
    runs = cut_lineage(R.latest_run_per_day(markers).select(*RUN_KEY))
    changes = daily_changes(spark, pages, runs, target, folder)
    counts = cut_lineage(count_by_location(filter_trusted(target), target.select(F.max("ingestion_timestamp")).scalar()))
    changed = cut_lineage(C.count_changes(target, changes, counts))
    written = aggregate.versions()
    if not written:
        aggregate.write(counts, version=0)
    for (step,) in changed.select("step").distinct().orderBy("step").collect():  # one for each day
        if step not in written:
            until = changed.where(F.col("step") <= step).groupBy(*LOCATION_KEYS).agg(F.max_by("count_after", "step").alias("count_after"), F.max("step").alias("step"))
            aggregate.write(C.apply_count_changes(counts, until.withColumn("last_update", F.timestamp_seconds(F.col("step") * 86_400))), version=step)
    return changed.select(_day(), *LOCATION_KEYS, "count_before", "count_after")


def without_runs(markers: DataFrame, first_day: date, last_day: date, feeds: list[str] | None = None) -> DataFrame:
    """The markers without all commits, and day markers, of ``feeds`` (default: all) from ``first_day`` to ``last_day``."""
    return markers.where(~_withdrawn(first_day, last_day, feeds))


def _withdrawn(first_day: date, last_day: date, feeds: list[str] | None) -> Column:
    own = F.lit(True) if feeds is None else F.col("feed").isin(feeds)
    return own & F.col("ingestion_date").between(F.lit(first_day), F.lit(last_day))


def withdraw(
    spark: SparkSession, pages: DataFrame, markers: VersionedTable, target: DataFrame, dimension: VersionedTable, aggregate: VersionedTable,
    folder: str, first_day: date, last_day: date, feeds: list[str] | None = None,
) -> DataFrame:
    """Undo the loads of some days and return the ids that this changes (see ``differing_ids``).

    ``target`` is the dimension before any load. The commits go first, so that no
    other job reads the runs meanwhile; then the dimension is repaired and the
    aggregate published from it. Each is a new version: readers keep the old one
    until it is complete, and keep it where the new aggregate fails a gate. All other days' batches come from ``folder`` where an
    earlier load left them there.
    """
    runs = cut_lineage(R.latest_run_per_day(markers.read()).select(*RUN_KEY))
    steps = silver.stored_steps(spark, pages, runs, folder)
    silver.assert_unique_per_step(steps)
    if not dimension.versions():
        dimension.write(silver.merge_steps(target, steps.drop("feed")))
    before = dimension.read()
    markers.write(without_runs(markers.read(), first_day, last_day, feeds))
    gone = _withdrawn(first_day, last_day, feeds)
    kept = steps.withColumn("ingestion_date", _day()).where(~gone).drop("ingestion_date", "feed")
    dimension.write(silver.merge_steps(target, kept))
    after = dimension.read()
    changed = cut_lineage(C.differing_ids(before, after))
    try:
        gold.publish(after, after.select(F.max("ingestion_timestamp")).scalar(), store=aggregate)
    except GateFailed as failure:
        log.error("the aggregate was not published from the repaired dimension: %s", failure)
    return changed
