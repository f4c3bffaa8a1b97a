"""End-to-end refresh: ingest, curate, publish.

Each layer reads only the stored output of the one before, so any layer can
be rerun alone after a stop. A failed gate stops every later layer:
a feed failing a silver gate is left out of the merge, no committed run at
all stops the refresh after ingest, and a failed gold gate publishes
nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tapline.operators.quality import GateFailed
from tapline.operators.runs import NoCommittedRun
from tapline.plans import bronze, gold, silver
from tapline.schemas import AGGREGATE_SCHEMA
from tapline.sources.records import scan_landed

log = logging.getLogger(__name__)


@dataclass
class Layout:
    """Where each layer stores its output, under one warehouse folder."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/bronze/pages"

    @property
    def manifest(self) -> str:
        return f"{self.root}/bronze/manifest"

    @property
    def dimension(self) -> str:
        return f"{self.root}/silver/venue_dim"

    @property
    def aggregate(self) -> str:
        return f"{self.root}/gold/venue_counts"


@dataclass
class RefreshResult:
    gold: DataFrame
    silver_report: list[dict]
    gold_report: list[dict]


def run_bronze(spark: SparkSession, layout: Layout, pages: DataFrame, registry: DataFrame, as_of: Column) -> DataFrame:
    return bronze.ingest(spark, pages, registry, layout.landing, layout.manifest, committed_at=as_of).manifest


def run_silver(
    spark: SparkSession, layout: Layout, manifest: DataFrame, seed_dimension: DataFrame, as_of: Column
) -> silver.CurateResult:
    store = silver.dimension_store(spark, layout.dimension)
    target = store.read() if store.versions() else seed_dimension
    landed = bronze.committed_pages(spark, layout.landing, layout.manifest)
    return silver.curate(
        spark, lambda runs: scan_landed(landed, runs), bronze.manifest_markers(manifest), target, as_of, store=store
    )


def run_gold(spark: SparkSession, layout: Layout, dimension: DataFrame, as_of: Column) -> gold.PublishResult:
    return gold.publish(dimension, as_of, store=gold.aggregate_store(spark, layout.aggregate))


def refresh(
    spark: SparkSession,
    layout: Layout,
    pages: DataFrame,
    registry: DataFrame,
    seed_dimension: DataFrame,
    as_of: Column,
) -> RefreshResult:
    """Run the three layers in order; returns the published aggregate rows.

    Raises :class:`NoCommittedRun` when ingest commits nothing at all. A
    failed gold gate returns an empty aggregate and publishes nothing.
    """
    manifest = run_bronze(spark, layout, pages, registry, as_of)
    if manifest.isEmpty():
        raise NoCommittedRun("ingest committed no run; curate and publish were not run")
    curated = run_silver(spark, layout, manifest, seed_dimension, as_of)
    try:
        published = run_gold(spark, layout, curated.table, as_of)
    except GateFailed as failure:
        log.error("publish stopped: %s", failure)
        empty = spark.createDataFrame([], AGGREGATE_SCHEMA)
        return RefreshResult(gold=empty, silver_report=curated.report, gold_report=failure.failures)
    return RefreshResult(gold=published.rows, silver_report=curated.report, gold_report=published.report)
