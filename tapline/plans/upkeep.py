"""Upkeep of the landing zone: finish interrupted commits, drop expired runs.

Recovery comes first, so a complete run is committed before its age is judged.
Both steps write new landing tables beside the old ones; readers move over once
the write is complete, and a stopped upkeep is simply run again. Days to fetch
again stay uncommitted, so the next fetch does not skip them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import pages as P
from tapline.operators import runs as R
from tapline.plans.bronze import commit_decisions, interrupted_runs, manifest_markers, sweep_landing
from tapline.schemas import LATEST_MARKER, RUN_KEY
from tapline.session import cut_lineage


def recovered_markers(markers: DataFrame, progress: DataFrame, registry: DataFrame, at: Column) -> DataFrame:
    """``markers`` with a commit marker for each interrupted run that is complete.

    The day's pointer then names that run; an earlier pointer is replaced.
    """
    decisions = interrupted_runs(markers, progress, registry).where(F.col("action") == "commit").select(*RUN_KEY)
    commits = cut_lineage(commit_decisions(progress.join(decisions, RUN_KEY, "left_semi"), registry, at))
    days = commits.select("feed", "ingestion_date", F.lit(LATEST_MARKER).alias("file_name"))
    day_level, run_level = (markers.where(c) for c in (F.col("run_id").isNull(), F.col("run_id").isNotNull()))
    others = day_level.join(days, ["feed", "ingestion_date", "file_name"], "left_anti").select(*markers.columns)
    return run_level.unionByName(others).unionByName(manifest_markers(commits))


def tidy_landing(
    spark: SparkSession, pages: DataFrame, markers: DataFrame, registry: DataFrame, as_of: Column, at: Column, out_root: str
) -> DataFrame:
    """Recover, expire, and list the runs that are left.

    ``as_of`` is the day that retention counts back from, ``at`` the time of new
    commits. The remaining landing tables are written under ``out_root``.
    """
    progress = cut_lineage(P.run_progress(P.attempt_profile(pages)))
    markers = cut_lineage(recovered_markers(markers, progress, registry, at))
    expired = cut_lineage(R.retention_expired(R.run_catalog(pages, markers), pages, markers, registry, as_of))
    pages_path, markers_path = sweep_landing(spark, pages, markers, expired, out_root)
    return R.run_catalog(spark.read.parquet(pages_path), spark.read.parquet(markers_path))
