"""Runnable queries over a landing root.

Each function takes a session and ``root``, the folder holding the tables
(``feed_pages``, ``run_markers``, ``feed_registry``, ``fetch_requests`` and
``venue_dim``, one Parquet table each), and returns a lazy DataFrame. Jobs
that write (ingest, curate, publish) live in :mod:`tapline.plans`; their
runnable forms are at the end of this module.

Clock: a query with an ``as_of`` parameter defaults to the newest time in the
data it reads (the last landed page, or the newest dimension row), so a rerun
over the same tables returns the same rows. The default is a scalar subquery,
evaluated inside the plan rather than collected to the driver.
"""

from __future__ import annotations

import zlib
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import clean
from tapline.functions.flags import quality_flags as add_flags
from tapline.operators import aggregate as A
from tapline.operators import history as H
from tapline.operators import merge as M
from tapline.operators import pages as P
from tapline.operators import profile as PR
from tapline.operators import quality as Q
from tapline.operators import runs as R
from tapline.plans.batch import build_batch
from tapline.schemas import DIMENSION_COLUMNS, PAGE_KEY, RUN_KEY, SOURCE_FIELDS
from tapline.sources import landing as L
from tapline.session import cut_lineage, scratch_path
from tapline.sources.records import scan_elements, scan_runs

SCAN_KEY = PAGE_KEY + ["pos"]


# ---------------------------------------------------------------- clocks


def landing_clock(pages: DataFrame) -> Column:
    """The newest ``landed_at`` of the fetch log, as a scalar subquery."""
    return pages.select(F.max("landed_at")).scalar()


def dimension_clock(dim: DataFrame) -> Column:
    """The newest ``ingestion_timestamp`` of the dimension."""
    return dim.select(F.max("ingestion_timestamp")).scalar()


def marker_clock(markers: DataFrame) -> Column:
    return markers.select(F.max("modified_at")).scalar()


def _ts(value, default: Column) -> Column:
    return default if value is None else F.lit(value).cast("timestamp")


def _date(value, default: Column) -> Column:
    """A date parameter; by default the UTC date of the data clock."""
    return R.utc_date(default) if value is None else F.lit(value).cast("date")


def _warehouse(spark: SparkSession, warehouse: str | None, name: str) -> str:
    """The folder a writing query uses: ``warehouse`` when given, else a new
    folder under the session's checkpoint root."""
    return warehouse.rstrip("/") if warehouse else scratch_path(spark, name)


# ---------------------------------------------------------------- pages


def page_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct fetch attempt classified as error, data, end or invalid."""
    return P.page_profile(L.feed_pages(spark, root))


def bad_page_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Status-200 payloads that cannot be used, with the reason and raw body.

    The rows are written to their own quarantine table (the record scan never
    reads them) and returned from it.
    """
    path = _warehouse(spark, warehouse, "quarantine") + "/bad_pages"
    P.bad_pages(L.feed_pages(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fetch-log rows landed more than once, with their number of copies."""
    return P.duplicate_rows(L.feed_pages(spark, root))


def fetch_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: attempts, errors, throttling, retried pages, first failed page."""
    return P.fetch_retry_summary(P.attempt_profile(L.feed_pages(spark, root)))


def _progress(spark: SparkSession, root: str) -> DataFrame:
    return P.run_progress(P.attempt_profile(L.feed_pages(spark, root)))


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Why each fetched run is, or is not, complete and committable."""
    return P.run_outcomes(_progress(spark, root), L.feed_registry(spark, root))


def check_volume(spark: SparkSession, root: str) -> DataFrame:
    """Volume gate per run against the feed's expected minimum."""
    return P.check_volume(_progress(spark, root), L.feed_registry(spark, root))


def approx_page_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of data page sizes per feed."""
    return P.page_size_quantiles(P.attempt_profile(L.feed_pages(spark, root)))


def late_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page rows of committed runs that landed after the commit marker."""
    commits = R.committed_runs(L.run_markers(spark, root))
    return P.late_rows_after_commit(L.feed_pages(spark, root), commits)


# ---------------------------------------------------------------- runs


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every run in the landing zone with pages, commit and pointer flags."""
    return R.run_catalog(L.feed_pages(spark, root), L.run_markers(spark, root))


def latest_run_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The run to read for each feed and day."""
    return R.latest_run_per_day(L.run_markers(spark, root))


def latest_valid_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's newest selectable day and run; fails when there is none."""
    return R.latest_valid_snapshot(L.run_markers(spark, root))


def midnight_straddle_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose id names another day than their day folder."""
    return R.midnight_straddle(L.feed_pages(spark, root), L.run_markers(spark, root))


def feed_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per registered feed: newest selectable day up to ``as_of`` and its age."""
    markers = L.run_markers(spark, root)
    day = _date(as_of, marker_clock(markers))
    return R.feed_freshness(L.feed_registry(spark, root), R.latest_run_per_day(markers), day)


def skip_ingested_days(spark: SparkSession, root: str) -> DataFrame:
    """Fetch, skip or reject each fetch request."""
    return R.skip_ingested_days(
        L.fetch_requests(spark, root), L.run_markers(spark, root), L.feed_registry(spark, root)
    )


def run_identity(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion date and run id of each fetch request, from one UTC reading."""
    ident = R.run_identity(F.col("requested_at"))
    return L.fetch_requests(spark, root).select(
        "request_id", ident["run_date"].alias("run_date"), ident["run_id"].alias("run_id")
    )


def marker_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run commit markers checked against the pages actually landed."""
    return R.marker_audit(L.run_markers(spark, root), _progress(spark, root))


def retention_sweep(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Runs older than their feed's retention period, with rows to drop.

    This is the report; :func:`tapline.plans.bronze.sweep_landing` takes it
    and writes the landing tables without the expired runs.
    """
    pages = L.feed_pages(spark, root)
    markers = L.run_markers(spark, root)
    day = _date(as_of, landing_clock(pages))
    catalog = R.run_catalog(pages, markers)
    return R.retention_expired(catalog, pages, markers, L.feed_registry(spark, root), day)


# ---------------------------------------------------------------- records


def json_pages_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every committed run, all sixteen fields as text."""
    markers = L.run_markers(spark, root)
    return scan_runs(L.feed_pages(spark, root), R.committed_runs(markers))


def latest_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of each feed's latest valid snapshot, the curate batch input."""
    markers = L.run_markers(spark, root)
    return scan_runs(L.feed_pages(spark, root), R.latest_valid_snapshot(markers, check=False), require_runs=True)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and key: presence and JSON types of record fields."""
    markers = L.run_markers(spark, root)
    elements = scan_elements(L.feed_pages(spark, root), R.committed_runs(markers))
    return PR.schema_drift(elements)


def _standardized(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    pages = L.feed_pages(spark, root)
    records = scan_runs(pages, R.committed_runs(L.run_markers(spark, root)))
    return clean.standardize(records, _ts(as_of, landing_clock(pages)))


def standardize(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every scanned record cleaned up: names, places, address, phone, coordinates."""
    cols = [
        "id", "name", "brewery_type", "address", "postal_code", "city", "state", "country",
        "latitude", "longitude", "phone", "website_url", "ingestion_timestamp",
    ]
    return _standardized(spark, root, as_of).select(*SCAN_KEY, *cols)


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Venue names trimmed of leading and trailing spaces only."""
    return _standardized(spark, root).select(*SCAN_KEY, "name")


def title_case(spark: SparkSession, root: str) -> DataFrame:
    """Country and city trimmed and capitalised word by word."""
    return _standardized(spark, root).select(*SCAN_KEY, "country", "city")


def resolve_state(spark: SparkSession, root: str) -> DataFrame:
    """State from the current field, else the legacy one, title-cased."""
    return _standardized(spark, root).select(*SCAN_KEY, "state")


def compose_address(spark: SparkSession, root: str) -> DataFrame:
    """One address line composed from the street lines."""
    return _standardized(spark, root).select(*SCAN_KEY, "address")


def normalize_phone(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers reduced to ASCII digits and plus signs."""
    return _standardized(spark, root).select(*SCAN_KEY, "phone")


def round_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates parsed and rounded to six decimals; junk becomes NULL."""
    return _standardized(spark, root).select(*SCAN_KEY, "latitude", "longitude")


def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """The four quality flags of every standardised record."""
    flagged = add_flags(_standardized(spark, root))
    return flagged.select(*SCAN_KEY, "has_proper_encoding", "has_geolocation", "has_address", "has_website")


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The change hash of every standardised, flagged record."""
    pages = L.feed_pages(spark, root)
    records = scan_runs(pages, R.committed_runs(L.run_markers(spark, root)))
    return build_batch(records, landing_clock(pages), leading=SCAN_KEY).select(*SCAN_KEY, "hash_merge")


def encoding_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Records whose text carries U+FFFD, naming the affected fields.

    The quarantine table keeps each record's raw source values next to the
    affected field names; the result reads the key, id and fields from it.
    """
    pages = L.feed_pages(spark, root)
    records = scan_runs(pages, R.committed_runs(L.run_markers(spark, root)))
    raw = records.select(*SCAN_KEY, F.struct(*[F.col(f) for f in SOURCE_FIELDS]).alias("raw"), *SOURCE_FIELDS)
    flagged = PR.encoding_quarantine(clean.standardize(raw, landing_clock(pages)), keep=["raw"])
    path = _warehouse(spark, warehouse, "quarantine") + "/bad_encoding"
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*SCAN_KEY, "id", "bad_fields")


def coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Records with junk, non-finite or out-of-range raw coordinates."""
    return PR.coordinate_outliers(json_pages_scan(spark, root))


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct venues per feed and day over all committed runs."""
    return A.approx_distinct_per(json_pages_scan(spark, root), ["feed", "ingestion_date"])


# ---------------------------------------------------------------- batches


def silver_batch(spark: SparkSession, root: str, as_of=None, strict: bool = False) -> DataFrame:
    """The curate batch: latest snapshot records as dimension rows, with feed."""
    pages = L.feed_pages(spark, root)
    selected = R.latest_valid_snapshot(L.run_markers(spark, root), check=False)
    records = scan_runs(pages, selected, require_runs=True)
    return build_batch(records, _ts(as_of, landing_clock(pages)), strict=strict, leading=["feed"])


def silver_batch_strict(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The strict curate batch: blanks are NULL, coordinates range-checked."""
    return silver_batch(spark, root, as_of, strict=True)


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once in a feed's curate batch."""
    return Q.duplicate_keys(latest_snapshot_records(spark, root).select("feed", "id"), by=["feed"]).select(
        "feed", "id", F.col("occurrences").cast("long").alias("occurrences")
    )


def silver_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every silver gate per feed batch."""
    markers = L.run_markers(spark, root)
    feeds = R.latest_valid_snapshot(markers, check=False).select("feed")
    return Q.silver_gate_report(silver_batch(spark, root), feeds)


def trusted_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trusted venues per city and type, straight from the batches."""
    batch = silver_batch(spark, root)
    return A.count_by_location(A.filter_trusted(batch))


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and source field: how often the latest snapshot leaves it empty."""
    return PR.field_completeness(latest_snapshot_records(spark, root))


def city_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw city spellings merged into one standardised city."""
    return PR.city_variants(latest_snapshot_records(spark, root))


def approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    """The twenty cities with the most distinct venues, estimated."""
    records = latest_snapshot_records(spark, root)
    std = clean.standardize(records, F.lit(None)).where(F.col("city").isNotNull())
    return A.approx_top_groups(std, ["country", "city"], n=20)


def retained_records(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows no feed's latest snapshot lists any more."""
    ids = latest_snapshot_records(spark, root).select("id")
    return PR.retained_records(L.venue_dim(spark, root), ids)


# ---------------------------------------------------------------- history


def _selected_batches(spark: SparkSession, root: str):
    pages = L.feed_pages(spark, root)
    selected = R.latest_run_per_day(L.run_markers(spark, root))
    records = scan_runs(pages, selected)
    return selected, records


def _compared(spark: SparkSession, root: str):
    selected, records = _selected_batches(spark, root)
    numbered = H.number_runs(selected)
    batch = build_batch(records, F.lit(None), leading=RUN_KEY)
    hashes = H.id_hashes(batch, numbered)
    return numbered, hashes


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Venues added, removed or changed between consecutive selected days."""
    numbered, hashes = _compared(spark, root)
    return H.snapshot_diff(H.compare_consecutive(hashes, numbered))


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and selected day: venues added, removed, changed, unchanged."""
    numbered, hashes = _compared(spark, root)
    return H.daily_change_counts(H.compare_consecutive(hashes, numbered), numbered)


def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of every venue per feed, with validity dates."""
    numbered, hashes = _compared(spark, root)
    return H.change_history(hashes, numbered)


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """The four flag failure ratios of every selected daily run."""
    selected, records = _selected_batches(spark, root)
    flagged = add_flags(clean.standardize(records, F.lit(None)))
    return H.flag_ratios(flagged, selected)


def feed_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Records per selected daily run and the change from the previous day."""
    selected, records = _selected_batches(spark, root)
    return H.volume_trend(records, selected)


# ---------------------------------------------------------------- dimension


def filter_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows with proper encoding and an address."""
    return A.filter_trusted(L.venue_dim(spark, root))


def gold_rows(dim: DataFrame, as_of: Column) -> DataFrame:
    return A.count_by_location(A.filter_trusted(dim), as_of)


def count_by_location(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct trusted venues per country, state, city and type."""
    dim = L.venue_dim(spark, root)
    return gold_rows(dim, _ts(as_of, dimension_clock(dim)))


def count_by_location_strict(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Location counts where blank addresses and missing ids are left out."""
    dim = L.venue_dim(spark, root)
    return A.count_by_location(A.strict_trusted(dim), _ts(as_of, dimension_clock(dim)))


def approx_count_by_location(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Estimated distinct trusted venues per location group."""
    dim = L.venue_dim(spark, root)
    return A.approx_count_by_location(A.filter_trusted(dim), _ts(as_of, dimension_clock(dim)))


def gold_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """The aggregate's gates over one computation of the aggregate."""
    dim = L.venue_dim(spark, root)
    return Q.gold_gate_report(gold_rows(dim, dimension_clock(dim)))


def location_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trusted venues at every level of the place hierarchy."""
    return A.location_rollup(A.filter_trusted(L.venue_dim(spark, root)))


# ---------------------------------------------------------------- merge


def _merge_inputs(spark: SparkSession, root: str, as_of=None):
    """Target dimension and the merge source: batch rows of feeds without
    repeated ids."""
    batch = cut_lineage(silver_batch(spark, root, as_of))
    repeated = Q.duplicate_keys(batch.select("feed", "id"), by=["feed"]).select("feed").distinct()
    source = batch.join(repeated, "feed", "left_anti").select(*DIMENSION_COLUMNS)
    return L.venue_dim(spark, root), source


def upsert_changed(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Merge the curate batch into the dimension by id, write the result as a new
    version unless nothing changed, and read it back."""
    from tapline.plans import silver

    store = silver.dimension_store(
        spark, _warehouse(spark, warehouse, "merge") + "/venue_dim", _catalog_name(root, "tapline_silver.merged_venues"))
    target, source = _merge_inputs(spark, root, as_of)
    silver.merge_into(store, store.read() if store.versions() else target, cut_lineage(source))
    return store.read()


def upsert_actions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What the merge did to every row of the merged table."""
    target, source = _merge_inputs(spark, root, as_of)
    return M.merge_actions(target, source).select("id", "hash_merge", "action")


def upsert_changed_strict(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The strict merge: NULL-id source rows rejected, hashes null-safe."""
    target, source = _merge_inputs(spark, root, as_of)
    return M.upsert(target, source, strict=True)


# ---------------------------------------------------------------- jobs
#
# The job forms below write their tables into a fresh folder under the
# session's checkpoint root (``warehouse``, when not given) and return the
# rows the job produced, read back from storage.


def raw_landing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Each run's data pages, landed byte for byte up to the first stop."""
    from tapline.plans.bronze import landed_pages, write_landed
    from tapline.sources.records import read_landed

    path = _warehouse(spark, warehouse, "raw-landing") + "/pages"
    write_landed(landed_pages(L.feed_pages(spark, root)), path, mode="errorifexists")
    return read_landed(spark, path).select(*PAGE_KEY, "body")


def bronze_ingest(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Ingest job: land pages and commit the complete runs passing the volume gate."""
    from tapline.plans.bronze import ingest

    pages = L.feed_pages(spark, root)
    base = _warehouse(spark, warehouse, "bronze")
    result = ingest(
        spark, pages, L.feed_registry(spark, root), f"{base}/pages", f"{base}/manifest",
        committed_at=_ts(as_of, landing_clock(pages)),
    )
    return result.manifest


def recover_interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    """Feed-days whose day marker names a run without its own commit marker."""
    from tapline.plans.bronze import interrupted_runs

    return interrupted_runs(L.run_markers(spark, root), _progress(spark, root), L.feed_registry(spark, root))


def curate_silver(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Curate job: gate each feed's latest snapshot and upsert it into the dimension."""
    from tapline.plans import silver

    pages = L.feed_pages(spark, root)
    store = silver.dimension_store(
        spark, _warehouse(spark, warehouse, "silver") + "/venue_dim", _catalog_name(root, "tapline_silver.curated_venues"))
    target = store.read() if store.versions() else L.venue_dim(spark, root)
    result = silver.curate(
        spark,
        lambda runs: scan_runs(pages, runs),
        L.run_markers(spark, root),
        target,
        _ts(as_of, landing_clock(pages)),
        store=store,
    )
    return result.table


def publish_gold(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Publish job: gate and replace the location aggregate, then compact it."""
    from tapline.plans import gold

    dim = L.venue_dim(spark, root)
    store = gold.aggregate_store(
        spark, _warehouse(spark, warehouse, "gold") + "/venue_counts", _catalog_name(root, "tapline_gold.published_counts"))
    return gold.publish(dim, _ts(as_of, dimension_clock(dim)), store=store).rows


def medallion_refresh(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """End-to-end refresh: ingest, curate, publish; returns the published rows."""
    from tapline.plans.medallion import Layout, refresh

    pages = L.feed_pages(spark, root)
    layout = Layout(_warehouse(spark, warehouse, "refresh"))
    result = refresh(
        spark, layout, pages, L.feed_registry(spark, root), L.venue_dim(spark, root),
        _ts(as_of, landing_clock(pages)),
    )
    return result.gold


def replay_history(spark: SparkSession, root: str, warehouse: str | None = None, days_at_once: int = 8) -> DataFrame:
    """The dimension after curating every day's selected runs in date order. A
    stopped replay goes on in the same ``warehouse``; it has lost the work of
    ``days_at_once`` days at most."""
    from tapline.plans.silver import replay

    folder = _warehouse(spark, warehouse, "replay") + "/days"
    return replay(spark, L.feed_pages(spark, root), L.run_markers(spark, root), L.venue_dim(spark, root), folder, days_at_once)


def rebuild_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the dimension and the aggregate from all landed runs; reports by day
    what was loaded and published. Both are readable by name afterwards."""
    from tapline.plans import gold, silver
    from tapline.plans.rebuild import rebuild

    base = _warehouse(spark, warehouse, "rebuild")
    return rebuild(
        spark, L.feed_pages(spark, root), L.run_markers(spark, root),
        silver.dimension_store(spark, f"{base}/venue_dim", _catalog_name(root, "tapline_silver.current_venues")),
        gold.aggregate_store(spark, f"{base}/venue_counts", _catalog_name(root, "tapline_gold.current_counts")), f"{base}/days")


def compact_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The dimension rewritten into fewer files; every row unchanged.

    The named view over it keeps its comment and properties and moves to the
    packed files in one step.
    """
    from tapline.plans import silver
    from tapline.sources.tables import compact

    store = silver.dimension_store(
        spark, _warehouse(spark, warehouse, "compact") + "/venue_dim", _catalog_name(root, "tapline_silver.compacted_venues"))
    if not store.versions():
        silver.write_dimension(store, L.venue_dim(spark, root))
    compact(store)
    return store.read()


def paged_source(spark: SparkSession, root: str, max_pages: int = 10_000, wave_pages: int = 64, pause: float = 0.1) -> DataFrame:
    """Fetch every run of the fetch log again through a stand-in paged source
    that answers from the log, in parallel waves with three attempts a page,
    ``pause`` seconds apart."""
    from tapline.sources.paged import fetch_runs, table_source

    pages = L.feed_pages(spark, root)
    return fetch_runs(pages.select(*RUN_KEY).distinct(), table_source(pages), max_pages, wave_pages, pause=pause)


# ---------------------------------------------------------------- single rules and gates


def _flag(spark: SparkSession, root: str, flag: str) -> DataFrame:
    return add_flags(_standardized(spark, root)).select(*SCAN_KEY, flag)


def flag_encoding(spark: SparkSession, root: str) -> DataFrame:
    """True when none of the checked text fields holds U+FFFD (NULL is clean)."""
    return _flag(spark, root, "has_proper_encoding")


def flag_website(spark: SparkSession, root: str) -> DataFrame:
    """True when the record has a website (an empty one counts)."""
    return _flag(spark, root, "has_website")


def flag_address(spark: SparkSession, root: str) -> DataFrame:
    """True when the composed address is not NULL, which it never is."""
    return _flag(spark, root, "has_address")


def flag_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """True when both coordinates are present (NaN counts as present)."""
    return _flag(spark, root, "has_geolocation")


def audit_timestamp(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The processing time stamped on every standardised record."""
    return _standardized(spark, root, as_of).select(*SCAN_KEY, "ingestion_timestamp")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Scanned records as exactly the dimension's eighteen columns, in order."""
    pages = L.feed_pages(spark, root)
    records = scan_runs(pages, R.committed_runs(L.run_markers(spark, root)))
    return build_batch(records, landing_clock(pages))


def check_flag_ratio(spark: SparkSession, root: str) -> DataFrame:
    """The four flag failure ratios of each feed batch against their tolerances."""
    return silver_gate_report(spark, root).where(F.col("seq") >= 3)


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """The non-empty gate of each feed batch and of the aggregate."""
    silver_rows = silver_gate_report(spark, root).where(F.col("check_name") == "non_empty").select(
        F.lit("silver").alias("layer"), "feed", "total", "passed"
    )
    gold_rows_ = gold_gate_report(spark, root).where(F.col("check_name") == "non_empty").select(
        F.lit("gold").alias("layer"), F.lit(None).cast("string").alias("feed"), "total", "passed"
    )
    return silver_rows.unionByName(gold_rows_)


def check_positive_metric(spark: SparkSession, root: str) -> DataFrame:
    """The aggregate's positive-count gate (groups holding only NULL ids fail it)."""
    return gold_gate_report(spark, root).where(F.col("check_name") == "positive_count")


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """The aggregate's warning count of rows with a NULL country, state or type."""
    return gold_gate_report(spark, root).where(F.col("check_name") == "null_keys")


def scan_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Per committed run: responses rejected as unusable payloads, which give
    no records, next to the data pages read."""
    from tapline.sources.records import scan_rejections as rejections

    markers = L.run_markers(spark, root)
    return rejections(L.feed_pages(spark, root), R.committed_runs(markers))


def feed_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed by more than one feed's latest snapshot; merging those
    batches together fails by rule, so they need a decision first."""
    ids = latest_snapshot_records(spark, root).where(F.col("id").isNotNull()).select("feed", "id").distinct()
    return (
        ids.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_feeds"), F.array_sort(F.collect_list("feed")).alias("feeds"))
        .where(F.col("n_feeds") >= 2)
        .select("id", F.col("n_feeds").cast("long").alias("n_feeds"), "feeds")
    )


# ---------------------------------------------------------------- catalog tables


def _catalog_name(root: str, table: str) -> str:
    """The table's name with a suffix for its landing root, so that roots do not share tables."""
    return f"{table}_{zlib.crc32(root.rstrip('/').encode()):08x}"


def _catalog_location(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return _warehouse(spark, warehouse, name)


def bootstrap_dimension(spark: SparkSession, root: str, warehouse: str | None = None, name: str | None = None) -> DataFrame:
    """Create the dimension's database and partitioned table, with comments and
    properties, and load the stored dimension into it. A table that exists
    already is left as it is. Returns the table's rows."""
    from tapline.plans.catalog import create_dimension_table, create_loaded, load_dimension_table

    name = name or _catalog_name(root, "tapline_silver.venue_dim")
    if not spark.catalog.tableExists(name):
        location = _catalog_location(spark, warehouse, "catalog-silver")
        create_loaded(spark, name, location, create_dimension_table, load_dimension_table, L.venue_dim(spark, root))
    return spark.table(name).select(*DIMENSION_COLUMNS)


def table_scan(spark: SparkSession, root: str, warehouse: str | None = None, name: str | None = None) -> DataFrame:
    """Read the dimension by its catalog name; its rows are never changed. The
    table is created first where the catalog has none for this root."""
    return bootstrap_dimension(spark, root, warehouse, name)


def bootstrap_aggregate(spark: SparkSession, root: str, warehouse: str | None = None, name: str | None = None) -> DataFrame:
    """Create the aggregate's database and table and fill it. A table that exists
    already is left as it is. Returns the table's rows."""
    from tapline.plans.catalog import create_aggregate_table, create_loaded, replace_aggregate

    name = name or _catalog_name(root, "tapline_gold.venue_counts")
    if not spark.catalog.tableExists(name):
        location = _catalog_location(spark, warehouse, "catalog-gold")
        create_loaded(spark, name, location, create_aggregate_table, replace_aggregate, count_by_location(spark, root))
    return spark.table(name)


def full_refresh(spark: SparkSession, root: str, warehouse: str | None = None, name: str | None = None) -> DataFrame:
    """Replace every row of the aggregate table, keeping its comment and properties.
    The table is created first where the catalog has none for this root."""
    from tapline.plans.catalog import replace_aggregate

    name = name or _catalog_name(root, "tapline_gold.venue_counts")
    bootstrap_aggregate(spark, root, warehouse, name)
    replace_aggregate(spark, name, count_by_location(spark, root))
    return spark.table(name)


def run_commit(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Append one manifest row per committing run (the commit record alone)."""
    from tapline.plans.bronze import append_commits

    pages = L.feed_pages(spark, root)
    path = _warehouse(spark, warehouse, "manifest") + "/manifest"
    return append_commits(spark, pages, L.feed_registry(spark, root), path, _ts(as_of, landing_clock(pages)))


def upsert_strict_rejections(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Source rows the strict merge rejects (those without an id), reported
    next to its result so none disappears silently."""
    _, source = _merge_inputs(spark, root, as_of)
    return M.rejected_sources(source)


def run_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per run: how long fetching and landing took, and how long until the
    commit marker, to track ingest latency per feed."""
    commits = R.committed_runs(L.run_markers(spark, root))
    return P.run_durations(L.feed_pages(spark, root), commits)


def stale_venues(spark: SparkSession, root: str, as_of=None, horizon_days: int = 30) -> DataFrame:
    """Per country and state: dimension rows not refreshed within the horizon
    (30 days before the newest dimension time by default)."""
    dim = L.venue_dim(spark, root)
    return A.stale_venues(dim, _ts(as_of, dimension_clock(dim)), horizon_days)


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: how long page requests took, and how many were lost."""
    return P.request_latency(L.read_table(spark, root, "request_log"), L.read_table(spark, root, "feed_pages"))


def landing_upkeep(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Upkeep job: commit interrupted runs, drop expired ones, list what is left."""
    from tapline.plans.upkeep import tidy_landing

    pages = L.feed_pages(spark, root)
    clock = landing_clock(pages)
    return tidy_landing(
        spark, pages, L.run_markers(spark, root), L.feed_registry(spark, root),
        _date(as_of, clock), clock, _warehouse(spark, warehouse, "upkeep"))


def fetch_requested_days(
    spark: SparkSession, root: str, warehouse: str | None = None, max_pages: int = 10_000, pause: float = 0.1
) -> DataFrame:
    """Fetch job: work through the fetch requests, answered from the fetch log.

    Run again in the same ``warehouse``, it fetches only for requests that are
    not finished. ``pause`` seconds pass between attempts at a page. The table
    ``outcomes`` beside the landed pages also says why fetches failed.
    """
    from tapline.plans.fetch import fetch_requested, recorded_source
    from tapline.sources.tables import VersionedTable

    base = _warehouse(spark, warehouse, "fetch")
    outcomes = VersionedTable(spark, f"{base}/outcomes")
    outcomes.write(fetch_requested(
        spark, L.fetch_requests(spark, root), L.feed_registry(spark, root), recorded_source(L.feed_pages(spark, root)),
        f"{base}/pages", f"{base}/manifest", max_pages, pause))
    return outcomes.read().drop("reason")


def _combined_feeds(spark: SparkSession, root: str, as_of) -> tuple[DataFrame, DataFrame]:
    """Kept and lost rows of all feeds' latest batches, partner feeds included."""
    both = [L.read_table(spark, root, own).unionByName(L.read_table(spark, root, partner))
            for own, partner in (("feed_pages", "partner_pages"), ("run_markers", "partner_markers"))]
    pages, markers = both
    runs = R.latest_valid_snapshot(markers, check=False)
    batch = cut_lineage(build_batch(scan_runs(pages, runs, require_runs=True), _ts(as_of, landing_clock(pages)), leading=["feed"]))
    unfit = Q.duplicate_keys(batch.select("feed", "id"), by=["feed"]).select("feed").distinct()
    return M.resolve_feed_conflicts(batch.join(unfit, "feed", "left_anti"), runs)


def feed_id_conflicts_resolution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One merge source from all feeds: a venue listed by several has its newest row."""
    return _combined_feeds(spark, root, as_of)[0]


def feed_id_conflicts_lost(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The rows that another feed's newer row replaced in the combined merge source."""
    return _combined_feeds(spark, root, as_of)[1]


def link_duplicate_venues(spark: SparkSession, root: str) -> DataFrame:
    """One id for each real venue, where feeds registered it under several."""
    from tapline.operators.venues import link_venues

    return link_venues(feed_id_conflicts_resolution(spark, root).where(F.col("id").isNotNull()))


def nearest_venue(spark: SparkSession, root: str) -> DataFrame:
    """The nearest other venue of every located venue, to plan visits and deliveries."""
    from tapline.operators.venues import nearest_venues

    return nearest_venues(L.venue_dim(spark, root))


def locate_venues(spark: SparkSession, root: str) -> DataFrame:
    """An estimated location for every venue without a valid one, from venues of its city or state."""
    from tapline.operators.venues import locate_venues as locate

    return locate(L.venue_dim(spark, root))


# ---------------------------------------------------------------- from day to day


def nightly_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Commit each run on the first night it is complete; lists the attempt stored for each page."""
    from tapline.plans.nightly import ingest_nights

    base = _warehouse(spark, warehouse, "nightly")
    return ingest_nights(spark, L.feed_pages(spark, root), L.feed_registry(spark, root), f"{base}/pages", f"{base}/manifest")


def field_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Which field of which venue each day's load changed, from what to what."""
    from tapline.plans.daily import changed_fields

    folder = _warehouse(spark, warehouse, "field-changes") + "/days"
    return changed_fields(spark, L.feed_pages(spark, root), L.run_markers(spark, root), L.venue_dim(spark, root), folder)


def location_count_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keep the location aggregate current after each day's load; lists every count that changed."""
    from tapline.plans import gold
    from tapline.plans.daily import keep_counts

    base = _warehouse(spark, warehouse, "counts")
    store = gold.aggregate_store(spark, f"{base}/venue_counts", _catalog_name(root, "tapline_gold.daily_counts"))
    return keep_counts(spark, L.feed_pages(spark, root), L.run_markers(spark, root), L.venue_dim(spark, root), store, f"{base}/days")


def withdraw_days(
    spark: SparkSession, root: str, first_day: str = "2024-03-20", last_day: str = "2024-03-26", feeds: list[str] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Undo what ``feeds`` (default: all) loaded from ``first_day`` to ``last_day``; lists the ids that this changes.

    The markers, the dimension and the aggregate lie in ``warehouse`` and are created there
    first where it has none.
    """
    from tapline.plans import gold, silver
    from tapline.plans.daily import withdraw
    from tapline.sources.tables import VersionedTable

    base = _warehouse(spark, warehouse, "withdraw")
    markers = VersionedTable(spark, f"{base}/run_markers")
    if not markers.versions():
        markers.write(L.run_markers(spark, root))
    return withdraw(
        spark, L.feed_pages(spark, root), markers, L.venue_dim(spark, root),
        silver.dimension_store(spark, f"{base}/venue_dim", _catalog_name(root, "tapline_silver.repaired_venues")),
        gold.aggregate_store(spark, f"{base}/venue_counts", _catalog_name(root, "tapline_gold.repaired_counts")),
        f"{base}/days", date.fromisoformat(first_day), date.fromisoformat(last_day), feeds)
