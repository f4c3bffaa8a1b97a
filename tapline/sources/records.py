"""Reading records out of landed pages.

For each run to read, a page's response is its status-200 attempt with the
highest attempt number. Pages whose response is ``data`` and that lie below
the run's first ``end`` page are read; every array element becomes one row
with the sixteen source fields as text and ``pos``, its 1-based index.

Only the bodies of the chosen responses are decoded into records; the page
choice itself is made on small per-attempt facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.payload import element_record, numbers_as_text, with_payload
from tapline.operators.pages import attempt_profile, page_responses
from tapline.operators.runs import NoCommittedRun
from tapline.schemas import ATTEMPT_KEY, PAGE_KEY, RUN_KEY, SOURCE_FIELDS
from tapline.session import BROADCAST_ROW_LIMIT, cut_lineage, join_small

SCAN_COLUMNS = PAGE_KEY + ["pos"] + SOURCE_FIELDS

# An empty JSON array, with JSON white space (space, tab, CR, LF) around and inside.
EMPTY_ARRAY_PATTERN = r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*$"


def pages_of_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """The fetch-log rows of the given runs (a run-key DataFrame)."""
    return join_small(pages, runs.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")



def _explode_elements(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element with its source fields.

    Elements become records before they are exploded: a filter on a field then stays
    above the explode and reads the record, instead of decoding the element anew for
    every mention of the field.
    """
    records = F.posexplode(F.transform("elements", element_record)).alias("p0", "r")
    return df.select(*keep, records).select(
        *keep, (F.col("p0") + 1).cast("int").alias("pos"), *[F.col(f"r.{f}").alias(f) for f in SOURCE_FIELDS])


def explode_records(bodies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array element of each body: ``pos`` and the sixteen fields."""
    keep = keep if keep is not None else PAGE_KEY
    decoded = with_payload(bodies.withColumns({"status": F.lit(200), "body": numbers_as_text(F.col("body"))}))
    return _explode_elements(decoded, keep)



def readable_elements(run_pages: DataFrame, n_runs: int | None = None, as_written: bool = False) -> DataFrame:
    """Per readable page: its response's array elements (``elements``).

    With ``as_written``, numbers in the source fields come as text, spelled as in the body.

    Each status-200 attempt is parsed once, on the map side. The response of
    a page (its highest status-200 attempt) is chosen with one aggregation
    keyed by page that carries the parsed elements, so landed copies collapse
    map-side and bodies cross the network once. End pages are found on small
    per-page facts; the per-run table is broadcast when ``n_runs`` (a
    measured bound on its rows) is small, else joined by shuffle.
    """
    ok = run_pages.where(F.col("status") == 200).select(*ATTEMPT_KEY, "status", "body")
    parsed = with_payload(ok.withColumn("body", numbers_as_text(F.col("body"))) if as_written else ok).select(*ATTEMPT_KEY, "kind", "elements")
    best = parsed.groupBy(*PAGE_KEY).agg(F.max_by(F.struct("kind", "elements"), "attempt").alias("r")).select(
        *PAGE_KEY, F.col("r.kind").alias("kind"), F.col("r.elements").alias("elements")
    )
    # End pages need no parse: a response is an empty array exactly when its
    # text is '[' and ']' with JSON white space around them (the pattern
    # stops at the first character of a data page).
    is_end = F.col("body").cast("string").rlike(EMPTY_ARRAY_PATTERN)
    end = (
        ok.select(*ATTEMPT_KEY, is_end.alias("is_end"))
        .groupBy(*PAGE_KEY)
        .agg(F.max_by("is_end", "attempt").alias("is_end"))
        .where("is_end")
        .groupBy(*RUN_KEY)
        .agg(F.min("page").alias("end_page"))
    )
    if n_runs is not None and n_runs <= BROADCAST_ROW_LIMIT:
        end = F.broadcast(end)
    return (
        best.where(F.col("kind") == "data")
        .join(end, RUN_KEY, "left")
        .where(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
        .select(*PAGE_KEY, "elements")
    )


class NoRunsToRead(NoCommittedRun):
    """Raised by :func:`scan_runs` with ``require_runs`` when no run is given."""


def _runs_and_pages(pages: DataFrame, runs: DataFrame, require_runs: bool) -> tuple[DataFrame, int]:
    keys = cut_lineage(runs.select(*RUN_KEY).distinct())
    # Days are few, whatever the data: one for each date in the landing zone.
    days = {r[0]: r[1] for r in keys.groupBy("ingestion_date").count().collect()}
    n_runs = sum(days.values())
    if require_runs and n_runs == 0:
        raise NoRunsToRead("no committed run exists to read")
    small = n_runs <= BROADCAST_ROW_LIMIT
    run_pages = pages.where(F.col("ingestion_date").isin(list(days))).join(F.broadcast(keys) if small else keys, RUN_KEY, "left_semi")
    return run_pages, n_runs


def scan_elements(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Array elements of the given runs' readable pages as VARIANTs, with ``pos``."""
    run_pages, n_runs = _runs_and_pages(pages, runs, False)
    elements = readable_elements(run_pages, n_runs)
    return elements.select(*PAGE_KEY, F.posexplode("elements").alias("p0", "element")).select(
        *PAGE_KEY, (F.col("p0") + 1).cast("int").alias("pos"), "element"
    )


def scan_runs(pages: DataFrame, runs: DataFrame, require_runs: bool = False) -> DataFrame:
    """Records of the given runs, one row per array element of their pages.

    The run keys are counted once; that count bounds every per-run table, so
    it decides between broadcast and shuffle joins. With ``require_runs``,
    an empty run list raises :class:`NoRunsToRead`.
    """
    run_pages, n_runs = _runs_and_pages(pages, runs, require_runs)
    return _explode_elements(readable_elements(run_pages, n_runs, as_written=True), PAGE_KEY)


def scan_rejections(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run to read: how many of its page responses were rejected as
    unusable payloads (they contribute no records)."""
    responses = page_responses(attempt_profile(pages_of_runs(pages, runs)))
    return responses.groupBy(*RUN_KEY).agg(
        F.count_if(F.col("kind") == "invalid").alias("rejected_pages"),
        F.count_if(F.col("kind") == "data").alias("data_pages"),
    )


LANDED_SCHEMA = "page int, attempt int, body binary, feed string, ingestion_date date, run_id string"


def read_landed(spark, path: str) -> DataFrame:
    """Landed pages written by the ingest job, partition columns typed exactly."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def scan_landed(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the given runs from landed pages (one data page per row,
    already cut at the end marker), so no page choice is needed."""
    return explode_records(pages_of_runs(landed, runs).select(*PAGE_KEY, "body"))
