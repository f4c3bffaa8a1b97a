"""Nightly ingest: commit each run on the first night on which it is complete.

A night covers all pages landed by its end. Nights that were missed are caught up
in one pass: a run is judged as it stood on every night on which pages of it
landed, which are few, and commits as of the first that will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import pages as P
from tapline.operators.runs import utc_date
from tapline.plans import bronze as B
from tapline.schemas import ATTEMPT_KEY, LEDGER_SCHEMA, MANIFEST_SCHEMA, PAGE_KEY, RUN_KEY
from tapline.session import cut_lineage, join_small
from tapline.sources.landing import distinct_attempts
from tapline.sources.records import read_landed
from tapline.sources.tables import _exists


def _as_of_nights(profile: DataFrame, nights: DataFrame) -> DataFrame:
    """The attempts that each run had on each of its nights.

    ``run_id`` becomes the pair of night and run id, so a run on another night counts as
    another run, and the first by that pair is the one that commits first.
    """
    dated = profile.join(nights, ATTEMPT_KEY)
    of_run = dated.select(*RUN_KEY, F.col("night").alias("as_of")).distinct()
    return dated.join(of_run, RUN_KEY).where("night <= as_of").withColumn("run_id", F.struct(F.col("as_of").alias("night"), "run_id")).drop("night", "as_of")


def ingest_nights(spark: SparkSession, pages: DataFrame, registry: DataFrame, landing_path: str, manifest_path: str) -> DataFrame:
    """Land and commit what has become complete; list the pages of all committed runs.

    One row per page that a commit counts: the ``attempt`` stored for it, its
    ``n_records`` and ``committed_on``, the night. Commits are final: runs in the
    manifest, and days closed by one, are not judged again. Bodies are landed first
    and the manifest is appended last, so a night that failed can be repeated;
    what it landed already is not landed twice.
    """
    done = _exists(spark, manifest_path)
    todo = B.not_committed(pages, spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path), registry) if done else pages
    profile = cut_lineage(P.attempt_profile(pages))
    nights = todo.groupBy(*ATTEMPT_KEY).agg(F.min(utc_date(F.col("landed_at"))).alias("night"))
    facts = P.page_facts(_as_of_nights(profile, nights))
    midnight = F.timestamp_seconds(F.unix_date("run_id.night") * 86_400)
    able = B.commit_decisions(P.run_progress(facts=facts), registry, midnight).join(B.counted_attempts(facts), RUN_KEY)
    # A feed with several runs a day keeps each run's first night only.
    columns = [c for c in LEDGER_SCHEMA.names if c not in RUN_KEY]
    first = able.withColumn("run", F.col("run_id.run_id")).groupBy("feed", "ingestion_date", "run").agg(
        F.min_by(F.struct(*columns), "run_id.night").alias("c"))
    commits = cut_lineage(first.select("feed", "ingestion_date", F.col("run").alias("run_id"), "c.*").select(*LEDGER_SCHEMA.names))

    landed = distinct_attempts(join_small(todo.where("status = 200"), _ledger(commits), ATTEMPT_KEY, "left_semi")).select(*ATTEMPT_KEY, "body")
    if _exists(spark, landing_path):
        landed = landed.join(read_landed(spark, landing_path).select(*ATTEMPT_KEY), ATTEMPT_KEY, "left_anti")
    B.write_landed(landed, landing_path)
    commits.write.mode("append").parquet(manifest_path)

    counted = _ledger(spark.read.schema(LEDGER_SCHEMA).parquet(manifest_path))
    return counted.join(profile.select(*ATTEMPT_KEY, "n_records"), ATTEMPT_KEY).select(
        *PAGE_KEY, "attempt", "n_records", utc_date(F.col("finished_at_utc")).alias("committed_on"))


def _ledger(commits: DataFrame) -> DataFrame:
    """One row per page that a commit counts, with the attempt."""
    return commits.select(*RUN_KEY, "finished_at_utc", F.posexplode("page_attempts").alias("at", "attempt")).select(
        *RUN_KEY, (F.col("at") + 1).alias("page"), "attempt", "finished_at_utc")
