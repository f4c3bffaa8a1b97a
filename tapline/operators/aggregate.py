"""Location aggregates over the dimension or a batch.

Exact distinct counts are planned by Spark in two steps: rows are first
reduced to distinct (group, id) pairs, shuffled on the pair, then counted per
group with a map-side partial count. A city holding a large share of the rows
is therefore spread by id before it is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.schemas import LOCATION_KEYS


def filter_trusted(df: DataFrame) -> DataFrame:
    """Rows with proper encoding and an address; a NULL flag drops the row."""
    return df.where(F.col("has_proper_encoding") & F.col("has_address"))


def count_by_location(trusted: DataFrame, as_of: Column | None = None, keys: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL ids per location group; NULL keys form groups."""
    keys = keys or LOCATION_KEYS
    out = trusted.groupBy(*keys).agg(F.count_distinct("id").cast("long").alias("brewery_count"))
    if as_of is not None:
        out = out.withColumn("last_update", as_of.cast("timestamp"))
    return out


def strict_trusted(df: DataFrame) -> DataFrame:
    """Proper encoding, a non-NULL id and an address that is not blank."""
    return df.where(
        F.col("has_proper_encoding")
        & F.col("id").isNotNull()
        & F.col("address").isNotNull()
        & (F.trim(F.col("address")) != "")
    )


def distinct_estimate(col: str, lg_k: int) -> Column:
    """Estimated distinct non-NULL values with a DataSketches HLL sketch of
    2^lg_k buckets (relative standard error about 1.04 / 2^(lg_k / 2)).

    The sketch is a compact binary aggregation buffer that stays exact while
    a group is small and is merged map-side, so a large group costs one
    bounded sketch per task rather than a shuffle of its ids. Sketches skip
    empty texts, so values go in with a prefix and ``''`` counts as one.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k)).cast("double")


# Sketch sizes: 2^14 buckets (error about 0.8 %) for 5 % bounds, 2^16 (about
# 0.4 %) for 2 % bounds; both leave five standard errors of margin.
LG_K_5_PERCENT = 14
LG_K_2_PERCENT = 16


def approx_count_by_location(trusted: DataFrame, as_of: Column, lg_k: int = LG_K_5_PERCENT) -> DataFrame:
    """Estimated distinct ids per location group; a group without ids gives 0."""
    return trusted.groupBy(*LOCATION_KEYS).agg(
        distinct_estimate("id", lg_k).alias("brewery_count_est"),
        as_of.cast("timestamp").alias("last_update"),
    )


def location_rollup(trusted: DataFrame) -> DataFrame:
    """Distinct ids at every level of country > state > city > type.

    ``level`` counts the grouping columns in use (0 for the grand total);
    columns outside a level are NULL, and ``level`` tells a rolled-up NULL
    from a NULL group value.
    """
    gid = F.grouping_id(*LOCATION_KEYS)
    rolled = F.bit_count(F.col("_gid"))
    return (
        trusted.rollup(*LOCATION_KEYS)
        .agg(F.count_distinct("id").cast("long").alias("brewery_count"), gid.alias("_gid"))
        .withColumn("level", (F.lit(len(LOCATION_KEYS)) - rolled).cast("int"))
        .select("level", *LOCATION_KEYS, "brewery_count")
    )


def approx_top_groups(rows: DataFrame, keys: list[str], n: int = 20, lg_k: int = LG_K_2_PERCENT) -> DataFrame:
    """The ``n`` groups with the most distinct ids, estimated with a sketch.

    Ranking needs only the per-group estimates, so one aggregation and a
    top-``n`` sort suffice; ``rank`` runs 1, 2, ... by estimate. The final
    window runs over the ``n`` kept rows only.
    """
    est = rows.groupBy(*keys).agg(distinct_estimate("id", lg_k).alias("est_ids"))
    top = est.orderBy(F.col("est_ids").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    order = Window.orderBy(F.col("est_ids").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", *keys, "est_ids")


def approx_distinct_per(rows: DataFrame, keys: list[str], lg_k: int = LG_K_5_PERCENT) -> DataFrame:
    """Estimated distinct non-NULL ids per group of ``keys``."""
    return rows.groupBy(*keys).agg(distinct_estimate("id", lg_k).alias("est_ids"))


def stale_venues(dimension: DataFrame, as_of: Column, horizon_days: int) -> DataFrame:
    """Per country and state: venues whose row was last refreshed more than
    ``horizon_days`` days before ``as_of``, next to all venues there.

    Sizes a cleanup of venues no feed refreshes any more; one aggregation with
    map-side combining (a state holding most venues is summed per task first).
    """
    cutoff = as_of.cast("timestamp") - F.make_interval(days=F.lit(horizon_days))
    return dimension.groupBy("country", "state").agg(
        F.count(F.lit(1)).cast("long").alias("n_venues"),
        F.count_if(F.col("ingestion_timestamp") < cutoff).cast("long").alias("n_stale"),
        F.min("ingestion_timestamp").alias("oldest_refresh"),
    )
