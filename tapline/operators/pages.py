"""Per-attempt, per-page and per-run accounting over the fetch log.

Every function takes DataFrames and returns a lazy DataFrame. Bodies are
parsed once per attempt on the map side; only small per-attempt facts
(kind, record count, size) travel through shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.payload import with_payload
from tapline.schemas import ATTEMPT_KEY, PAGE_KEY, RUN_KEY
from tapline.session import cut_lineage
from tapline.sources.landing import distinct_attempts


def attempt_profile(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch attempt with its kind and record count.

    Columns: the attempt key, ``status``, ``kind``, ``reason``, ``n_records``
    and ``body_bytes``. The body is classified before de-duplication so the
    shuffle carries only these small columns.
    """
    base = pages.select(
        *ATTEMPT_KEY, "status", "body", F.octet_length("body").cast("int").alias("body_bytes")
    )
    profiled = with_payload(base).select(*ATTEMPT_KEY, "status", "kind", "reason", "n_records", "body_bytes")
    # Landed copies of an attempt are identical, so a plain distinct removes
    # them; it aggregates on the key columns alone (hash-based, map-side).
    return profiled.distinct()


def page_profile(pages: DataFrame) -> DataFrame:
    """Classify every distinct fetch attempt: error, data, end or invalid."""
    return attempt_profile(pages).select(
        *ATTEMPT_KEY, "status", "kind", "n_records", "body_bytes"
    )


def page_responses(profile: DataFrame) -> DataFrame:
    """Per page that has rows: its response, the status-200 attempt with the
    highest attempt number. ``kind`` is NULL when the page has none."""
    best = F.max(
        F.when(
            F.col("status") == 200,
            F.struct("attempt", "kind", "n_records", "body_bytes"),
        )
    )
    return profile.groupBy(*PAGE_KEY).agg(best.alias("r")).select(
        *PAGE_KEY,
        F.col("r.attempt").alias("attempt"),
        F.col("r.kind").alias("kind"),
        F.col("r.n_records").alias("n_records"),
        F.col("r.body_bytes").alias("body_bytes"),
    )


def first_stop_page(responses: DataFrame) -> DataFrame:
    """Per run, ``k``: the smallest page number whose response is missing
    (no row or no status-200 attempt) or is not ``data``.

    ``k`` is the smallest positive integer that is not a data page. The
    candidates are 1 and every data page plus one; those that are data pages
    themselves are removed with an anti-join keyed by run and page, so a run
    with very many pages is spread over many tasks.
    """
    data_pages = responses.where(F.col("kind") == "data").select(*PAGE_KEY)
    runs = responses.select(*RUN_KEY).distinct()
    candidates = runs.withColumn("page", F.lit(1)).unionByName(
        data_pages.withColumn("page", F.col("page") + 1)
    )
    gaps = candidates.where(F.col("page") >= 1).join(data_pages, PAGE_KEY, "left_anti")
    return gaps.groupBy(*RUN_KEY).agg(F.min("page").alias("k"))


def page_facts(profile: DataFrame) -> DataFrame:
    """Per page with rows: its response (kind, records) and attempt counts.

    One aggregation over the small per-attempt profile; the result is
    materialised in the checkpoint folder because every run-level summary
    reads it several times.
    """
    # The response is the highest status-200 attempt. Its kind travels as a
    # small integer code so every aggregate buffer is fixed-width and the
    # aggregation stays hash-based.
    ok_attempt = F.when(F.col("status") == 200, F.col("attempt"))
    code = F.when(F.col("kind") == "end", 1).when(F.col("kind") == "data", 2).when(F.col("kind") == "invalid", 3)
    facts = profile.groupBy(*PAGE_KEY).agg(
        F.max(ok_attempt).alias("attempt"),
        F.max_by(code, ok_attempt).alias("code"),
        F.max_by(F.col("n_records"), ok_attempt).alias("n_records"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") != 200).alias("n_failed"),
    ).select(
        *PAGE_KEY,
        "attempt",
        F.when(F.col("code") == 1, "end").when(F.col("code") == 2, "data").when(F.col("code") == 3, "invalid").alias("kind"),
        "n_records",
        "n_attempts",
        "n_failed",
    )
    return cut_lineage(facts)


def run_progress(profile: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Per run: where the fetch loop stops and what it gathered.

    Columns: run key, ``k`` (first page that is missing or not data),
    ``stop_kind`` (``missing``, ``invalid`` or ``end`` for page ``k``),
    ``data_pages`` (k - 1), ``total_records`` (records on pages below k),
    ``end_page`` (smallest page whose response is ``end``), ``attempts``
    and ``failed_attempts`` (distinct rows, and those with an error status).
    Pass ``facts`` (from :func:`page_facts`) to reuse them.
    """
    facts = facts if facts is not None else page_facts(profile)
    k = first_stop_page(facts)
    per_run = facts.join(k, RUN_KEY).groupBy(*RUN_KEY).agg(
        F.first("k").alias("k"),
        F.max(F.when(F.col("page") == F.col("k"), F.col("kind"))).alias("k_kind"),
        F.coalesce(
            F.sum(F.when((F.col("page") < F.col("k")) & (F.col("kind") == "data"), F.col("n_records"))),
            F.lit(0),
        )
        .cast("long")
        .alias("total_records"),
        F.min(F.when(F.col("kind") == "end", F.col("page"))).alias("end_page"),
        F.sum("n_attempts").alias("attempts"),
        F.sum("n_failed").alias("failed_attempts"),
    )
    return per_run.select(
        *RUN_KEY,
        "k",
        F.coalesce("k_kind", F.lit("missing")).alias("stop_kind"),
        "total_records",
        "end_page",
        "attempts",
        "failed_attempts",
        (F.col("k") - 1).cast("int").alias("data_pages"),
    )


def run_outcomes(progress: DataFrame, registry: DataFrame) -> DataFrame:
    """Explain for every run whether it is complete and committable, or why not."""
    reg = registry.select("feed", "expected_min", F.lit(True).alias("registered"))
    outcome = (
        F.when(F.col("stop_kind") == "missing", F.lit("missing_page"))
        .when(F.col("stop_kind") == "invalid", F.lit("invalid_page"))
        .when(F.col("total_records") == 0, F.lit("empty"))
        .when(F.col("registered").isNull(), F.lit("unregistered"))
        .when(F.col("total_records") < F.col("expected_min"), F.lit("below_minimum"))
        .otherwise(F.lit("complete"))
    )
    return progress.join(reg, "feed", "left").select(
        *RUN_KEY,
        outcome.alias("outcome"),
        "data_pages",
        "total_records",
        F.col("attempts").cast("long").alias("attempts"),
        F.col("failed_attempts").cast("long").alias("failed_attempts"),
    )


def check_volume(progress: DataFrame, registry: DataFrame) -> DataFrame:
    """Volume gate per run: passes with at least the feed's minimum, and never at 0."""
    reg = registry.select("feed", "expected_min")
    passed = (
        (F.col("total_records") > 0)
        & F.col("expected_min").isNotNull()
        & (F.col("total_records") >= F.col("expected_min"))
    )
    return progress.join(reg, "feed", "left").select(
        *RUN_KEY, "total_records", "expected_min", F.coalesce(passed, F.lit(False)).alias("passed")
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Status-200 attempts whose payload cannot be used, with the reason and body."""
    ok = pages.where(F.col("status") == 200)
    classified = with_payload(ok.select(*ATTEMPT_KEY, "status", "body"))
    bad = classified.where(F.col("reason").isNotNull()).select(*ATTEMPT_KEY, "reason", "body")
    return distinct_attempts(bad)


def duplicate_rows(pages: DataFrame) -> DataFrame:
    """Fetch-log rows landed more than once, with their number of copies.

    Rows are grouped on all ten columns; the body enters the key as its
    SHA-256 so the shuffle moves digests instead of payloads.
    """
    return (
        pages.groupBy(
            *ATTEMPT_KEY,
            "status",
            "per_page",
            "fetched_at",
            "landed_at",
            F.sha2(F.col("body"), 256).alias("body_sha"),
            F.octet_length("body").alias("body_len"),
        )
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*ATTEMPT_KEY, "copies")
    )


def fetch_retry_summary(profile: DataFrame) -> DataFrame:
    """Per run: attempts, errors, throttling, retried pages and first failed page."""
    per_page = profile.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") != 200).alias("n_errors"),
        F.count_if(F.col("status") == 429).alias("n_throttled"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
    )
    return per_page.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n_pages"),
        F.sum("n_attempts").cast("long").alias("n_attempts"),
        F.sum("n_errors").cast("long").alias("n_errors"),
        F.sum("n_throttled").cast("long").alias("n_throttled"),
        F.count_if(F.col("n_attempts") >= 2).cast("long").alias("n_retried_pages"),
        F.min(F.when(F.col("n_ok") == 0, F.col("page"))).cast("int").alias("first_failed_page"),
    )


def page_size_quantiles(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of data page sizes per feed.

    ``percentile_approx`` keeps a bounded sketch per feed and partition, so a
    feed holding most pages is merged map-side; with the default accuracy the
    rank error is at most 1/10,000 of the feed's page count.
    """
    q = F.percentile_approx("body_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        profile.where(F.col("kind") == "data")
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("n_pages"), q.alias("q"))
        .select(
            "feed",
            F.col("n_pages").cast("long").alias("n_pages"),
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def late_rows_after_commit(pages: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct page rows of committed runs that landed after the commit marker.

    ``commits`` holds the run key and ``committed_at``.
    """
    rows = distinct_attempts(pages.select(*ATTEMPT_KEY, "landed_at"))
    lateness = (F.unix_micros("landed_at") - F.unix_micros("committed_at")) / F.lit(1_000_000.0)
    return (
        rows.join(commits, RUN_KEY)
        .where(F.col("landed_at") > F.col("committed_at"))
        .select(*ATTEMPT_KEY, "landed_at", "committed_at", lateness.alias("lateness_seconds"))
    )


def run_durations(pages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per run: first fetch, last landing, the commit time and the spans.

    ``commits`` holds the run key and ``committed_at`` (runs without a commit
    get NULLs there). One aggregation over small columns of the fetch log.
    """
    per_run = pages.groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("landed_at").alias("last_landed_at"),
    )

    def seconds(later: str, earlier: str):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    return per_run.join(commits.select(*RUN_KEY, "committed_at"), RUN_KEY, "left").select(
        *RUN_KEY,
        "first_fetched_at",
        "last_landed_at",
        "committed_at",
        seconds("last_landed_at", "first_fetched_at").alias("fetch_seconds"),
        seconds("committed_at", "first_fetched_at").alias("commit_seconds"),
    )


def request_latency(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per feed and day: how long page requests took and how many got no answer.

    Requests and responses meet in one aggregation keyed by the attempt, where
    repeated rows count once. A percentile is a latency that occurred.
    """
    asked = requests.select(*ATTEMPT_KEY, "requested_at", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(1).alias("side"))
    answered = pages.select(*ATTEMPT_KEY, F.lit(None).cast("timestamp").alias("requested_at"), "fetched_at", F.lit(2).alias("side"))
    attempts = asked.unionByName(answered).groupBy(*ATTEMPT_KEY).agg(
        F.min("requested_at").alias("requested_at"), F.min("fetched_at").alias("fetched_at"), F.bit_or(F.col("side")).alias("sides"))
    seconds = (F.unix_micros("fetched_at") - F.unix_micros("requested_at")) / 1_000_000
    return attempts.withColumn("seconds", seconds).groupBy("feed", "ingestion_date").agg(
        F.count_if(F.col("sides") != 2).alias("n_requests"),
        F.count_if(F.col("sides") != 1).alias("n_responses"),
        F.count_if(F.col("sides") == 1).alias("n_lost"),
        F.count_if(F.col("sides") == 2).alias("n_unlogged"),
        F.expr("percentile_disc(0.5) within group (order by seconds)").alias("median_seconds"),
        F.expr("percentile_disc(0.99) within group (order by seconds)").alias("p99_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
