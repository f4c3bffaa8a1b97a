"""Run bookkeeping: which runs exist, which are committed, which one to read.

All inputs are small per-run tables (markers, registry, requests) or the
per-run summaries of :mod:`tapline.operators.pages`; every step is a join or
an aggregation keyed by feed and day or by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.payload import one_json_value
from tapline.schemas import (
    DEFAULT_RETENTION_DAYS,
    POINTER_WHITESPACE,
    RUN_KEY,
)
from tapline.sources.landing import day_level_success, day_pointers, run_level_success

DAY_KEY = ["feed", "ingestion_date"]


def pointer_text(content: Column) -> Column:
    """A day pointer's run id: its text without surrounding space, tab, CR, LF."""
    return F.btrim(content, F.lit(POINTER_WHITESPACE))


def committed_runs(markers: DataFrame) -> DataFrame:
    """Distinct runs holding a run-level commit marker, with the marker time."""
    return (
        run_level_success(markers)
        .groupBy(*RUN_KEY)
        .agg(F.min("modified_at").alias("committed_at"))
    )


def pointers(markers: DataFrame) -> DataFrame:
    """Per feed and day, the run id named by the day's ``_LATEST`` file."""
    return (
        day_pointers(markers)
        .select(*DAY_KEY, pointer_text(F.col("content")).alias("pointer"))
        .dropDuplicates(DAY_KEY)
    )


def run_catalog(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Every run seen in pages, in run-level markers or as a pointer target."""
    from_pages = pages.select(*RUN_KEY).distinct().withColumn("src", F.lit(1))
    from_markers = (
        markers.where(F.col("run_id").isNotNull())
        .select(
            *RUN_KEY,
            F.when(F.col("file_name") == "_SUCCESS", F.lit(2)).otherwise(F.lit(0)).alias("src"),
        )
    )
    from_pointers = pointers(markers).select(*DAY_KEY, F.col("pointer").alias("run_id"), F.lit(4).alias("src"))
    every = from_pages.unionByName(from_markers).unionByName(from_pointers)
    return every.groupBy(*RUN_KEY).agg(
        (F.max(F.col("src").bitwiseAND(1)) == 1).alias("has_pages"),
        (F.max(F.col("src").bitwiseAND(2)) == 2).alias("committed"),
        (F.max(F.col("src").bitwiseAND(4)) == 4).alias("pointed"),
    )


def latest_run_per_day(markers: DataFrame) -> DataFrame:
    """Per feed and day with a committed run: the pointed run when it is
    committed, else the greatest committed run id (text order)."""
    committed = committed_runs(markers).select(*RUN_KEY)
    greatest = committed.groupBy(*DAY_KEY).agg(F.max("run_id").alias("greatest"))
    valid_pointer = pointers(markers).join(
        committed.withColumnRenamed("run_id", "pointer"), DAY_KEY + ["pointer"], "left_semi"
    )
    return greatest.join(valid_pointer, DAY_KEY, "left").select(
        *DAY_KEY,
        F.coalesce("pointer", "greatest").alias("run_id"),
        F.col("pointer").isNotNull().alias("by_pointer"),
    )


def latest_per_feed(per_day: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per feed, the row with the greatest ingestion date."""
    extra = extra or []
    best = F.max(F.struct("ingestion_date", "run_id", *extra))
    return per_day.groupBy("feed").agg(best.alias("b")).select(
        "feed", "b.ingestion_date", "b.run_id", *[f"b.{c}" for c in extra]
    )


class NoCommittedRun(RuntimeError):
    """Raised when no feed has a committed run to read."""


def latest_valid_snapshot(markers: DataFrame, check: bool = True) -> DataFrame:
    """Per feed: its newest day with a selectable committed run, and that run.

    Raises :class:`NoCommittedRun` when no feed has one. The check runs one
    small action over the per-feed result; callers that count the runs
    anyway (the record scan) pass ``check=False`` and fail on their count.
    """
    result = latest_per_feed(latest_run_per_day(markers))
    if check and result.isEmpty():
        raise NoCommittedRun("no committed run exists in the landing zone")
    return result


def retention_expired(
    catalog: DataFrame, pages: DataFrame, markers: DataFrame, registry: DataFrame, as_of: Column
) -> DataFrame:
    """Runs older than their feed's retention period, with the rows to drop."""
    days = registry.select("feed", "retention_days")
    page_rows = pages.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("n_page_rows"))
    marker_rows = (
        markers.where(F.col("run_id").isNotNull())
        .groupBy(*RUN_KEY)
        .agg(F.count(F.lit(1)).alias("n_marker_rows"))
    )
    keep_days = F.coalesce(F.col("retention_days"), F.lit(DEFAULT_RETENTION_DAYS)).cast("int")
    return (
        catalog.select(*RUN_KEY)
        .join(days, "feed", "left")
        .withColumn("retention_days", keep_days)
        .where(F.col("ingestion_date") < F.date_sub(as_of.cast("date"), F.col("retention_days")))
        .join(page_rows, RUN_KEY, "left")
        .join(marker_rows, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "retention_days",
            F.coalesce("n_page_rows", F.lit(0)).cast("long").alias("n_page_rows"),
            F.coalesce("n_marker_rows", F.lit(0)).cast("long").alias("n_marker_rows"),
        )
    )


def marker_payload(content: Column) -> Column:
    """Struct of ``run_id``, ``total_pages`` and ``total_records`` from a
    marker's JSON text; each NULL when missing or of another JSON type."""
    v = one_json_value(content)

    def typed(path: str, kinds: tuple[str, ...], to: str) -> Column:
        value = F.try_variant_get(v, path, "variant")
        return F.when(F.schema_of_variant(value).isin(*kinds), F.try_variant_get(v, path, to))

    ints = ("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.struct(
        typed("$.run_id", ("STRING",), "string").alias("run_id"),
        typed("$.total_pages", ints, "bigint").alias("total_pages"),
        typed("$.total_records", ints, "bigint").alias("total_records"),
    )


def marker_audit(markers: DataFrame, progress: DataFrame) -> DataFrame:
    """Compare each run commit marker's recorded totals with the landed pages."""
    landed = progress.select(
        *RUN_KEY,
        F.col("data_pages").cast("long").alias("landed_pages"),
        F.col("total_records").cast("long").alias("landed_records"),
    )
    payload = run_level_success(markers).select(*RUN_KEY, marker_payload(F.col("content")).alias("p"))
    matches = (
        (F.col("p.run_id") == F.col("run_id"))
        & (F.col("p.total_pages") == F.col("landed_pages"))
        & (F.col("p.total_records") == F.col("landed_records"))
    )
    return (
        payload.join(landed, RUN_KEY, "left")
        .withColumns(
            {
                "landed_pages": F.coalesce("landed_pages", F.lit(0).cast("long")),
                "landed_records": F.coalesce("landed_records", F.lit(0).cast("long")),
            }
        )
        .select(
            *RUN_KEY,
            F.col("p.run_id").alias("payload_run_id"),
            F.col("p.total_pages").alias("payload_pages"),
            F.col("p.total_records").alias("payload_records"),
            "landed_pages",
            "landed_records",
            F.coalesce(matches, F.lit(False)).alias("matches"),
        )
    )


def midnight_straddle(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Runs whose id names another day than the day folder they sit in."""
    runs = pages.select(*RUN_KEY).unionByName(markers.where(F.col("run_id").isNotNull()).select(*RUN_KEY)).distinct()
    folder_day = F.date_format("ingestion_date", "yyyyMMdd")
    return runs.where(~F.col("run_id").startswith(folder_day)).select(
        *RUN_KEY,
        F.try_to_date(F.substring("run_id", 1, 8), "yyyyMMdd").alias("run_id_date"),
    )


def feed_freshness(registry: DataFrame, per_day: DataFrame, as_of: Column) -> DataFrame:
    """Per registered feed: newest selectable day up to ``as_of`` and its age."""
    day = as_of.cast("date")
    newest = latest_per_feed(per_day.where(F.col("ingestion_date") <= day))
    return registry.select("feed").join(newest, "feed", "left").select(
        "feed",
        F.col("ingestion_date").alias("last_date"),
        "run_id",
        F.datediff(day, F.col("ingestion_date")).cast("int").alias("days_stale"),
    )


def skip_ingested_days(requests: DataFrame, markers: DataFrame, registry: DataFrame) -> DataFrame:
    """Decide per fetch request: fetch, skip an ingested day, or reject."""
    done = day_level_success(markers).select(*DAY_KEY).distinct().withColumn("done", F.lit(True))
    reg = registry.select("feed", "allow_multiple_runs", F.lit(True).alias("registered"))
    rerun = F.coalesce(F.col("allow_rerun"), F.col("allow_multiple_runs"), F.lit(False))
    decision = (
        F.when(F.col("ingestion_date").isNull() | F.col("registered").isNull(), F.lit("reject"))
        .when(F.col("done") & ~rerun, F.lit("skip"))
        .otherwise(F.lit("fetch"))
    )
    return (
        requests.join(reg, "feed", "left")
        .join(done, DAY_KEY, "left")
        .withColumn("done", F.coalesce("done", F.lit(False)))
        .select("request_id", "feed", "ingestion_date", decision.alias("decision"))
    )


def run_identity(ts: Column) -> Column:
    """Struct ``(run_date, run_id)`` from one UTC clock reading.

    Derived from whole epoch seconds, so the session time zone plays no part
    and fractions of a second are dropped: the first eight characters of the
    run id always spell the date.
    """
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    days = F.floor(seconds / F.lit(86_400))
    of_day = seconds - days * F.lit(86_400)
    run_date = F.date_from_unix_date(days.cast("int"))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    run_id = F.concat(
        F.date_format(run_date, "yyyyMMdd"),
        F.lit("_"),
        two(F.floor(of_day / 3600)),
        two(F.floor((of_day % 3600) / 60)),
        two(of_day % 60),
    )
    return F.struct(run_date.alias("run_date"), run_id.alias("run_id"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def run_id_time(run_id: Column) -> Column:
    """A run id ``yyyyMMdd_HHmmss`` read as a UTC time, whatever the session
    time zone; NULL when the id does not spell a valid time."""
    day = F.try_to_date(F.substring(run_id, 1, 8), "yyyyMMdd")
    clock = F.substring(run_id, 10, 6)
    valid = clock.rlike("^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$") & (F.substring(run_id, 9, 1) == "_")
    seconds = (
        F.unix_date(day).cast("long") * 86_400
        + F.substring(clock, 1, 2).cast("long") * 3_600
        + F.substring(clock, 3, 2).cast("long") * 60
        + F.substring(clock, 5, 2).cast("long")
    )
    return F.when(valid & day.isNotNull() & (F.length(run_id) == 15), F.timestamp_seconds(seconds))
