"""Reading the landing-zone tables.

A landing root holds one Parquet table per name (``<root>/<name>.parquet``):
``feed_pages`` (one row per page fetch attempt), ``run_markers`` (one row per
marker file), ``feed_registry``, ``fetch_requests`` and ``venue_dim``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.schemas import ATTEMPT_KEY, DIMENSION_COLUMNS, LATEST_MARKER, PAGE_KEY, SUCCESS_MARKER
from tapline.session import prepare, spread


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log. When the files give fewer splits than the cluster has
    cores, rows are hash-partitioned by page, so parsing uses every core and
    per-page aggregations need no further shuffle; large inputs are read as
    they are split."""
    return spread(read_table(spark, root, "feed_pages"), PAGE_KEY)


def run_markers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_markers")


def feed_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_registry")


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_requests")


def venue_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "venue_dim").select(*DIMENSION_COLUMNS)


def distinct_attempts(pages: DataFrame) -> DataFrame:
    """One row per fetch attempt; landed copies of an attempt count once.

    Copies of an attempt are identical, so keeping any one is exact. The
    de-duplication aggregates map-side first, so a key landed many times is
    collapsed before the shuffle.
    """
    return pages.dropDuplicates(ATTEMPT_KEY)


def run_level_success(markers: DataFrame) -> DataFrame:
    """Run commit markers: run-level ``_SUCCESS`` rows."""
    return markers.where(F.col("run_id").isNotNull() & (F.col("file_name") == SUCCESS_MARKER))


def day_level_success(markers: DataFrame) -> DataFrame:
    return markers.where(F.col("run_id").isNull() & (F.col("file_name") == SUCCESS_MARKER))


def day_pointers(markers: DataFrame) -> DataFrame:
    return markers.where(F.col("run_id").isNull() & (F.col("file_name") == LATEST_MARKER))
