"""Profiles of the raw records: fields, keys, spellings, bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.clean import round_coordinate, standardize
from tapline.functions.flags import has_bad_encoding
from tapline.functions.payload import json_kind
from tapline.schemas import ENCODING_CHECKED, PAGE_KEY, SOURCE_FIELDS

SCAN_KEY = PAGE_KEY + ["pos"]

# Characters that make a field "blank" when it holds nothing else.
BLANK_PATTERN = r"^[ \t\r\n\u00a0]*$"


def schema_drift(elements: DataFrame) -> DataFrame:
    """Per feed and key: how many object records carry it, and its JSON types.

    ``elements`` holds ``feed`` and ``element`` (one VARIANT per array
    element). Keys are exact text; a repeated key counts once with its last
    value. The sixteen source fields always get a row, even when absent.
    """
    objects = elements.select(
        "feed", F.try_variant_get("element", "$", "map<string,variant>").alias("obj")
    ).where(F.col("obj").isNotNull())
    n_objects = objects.groupBy("feed").agg(F.count(F.lit(1)).alias("n_objects"))
    pairs = objects.select("feed", F.explode("obj").alias("field", "value")).withColumn("t", json_kind(F.col("value")))
    per_key = pairs.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("n_present"),
        *[F.count_if(F.col("t") == k).alias(f"n_{k}") for k in ("string", "number", "null", "other")],
    )
    expected = n_objects.select("feed", F.explode(F.array(*[F.lit(f) for f in SOURCE_FIELDS])).alias("field"))
    every = expected.unionByName(per_key.select("feed", "field")).distinct()
    counts = ["n_present", "n_string", "n_number", "n_null", "n_other"]
    return (
        every.join(per_key, ["feed", "field"], "left")
        .join(n_objects, "feed")
        .select(
            "feed",
            "field",
            F.col("field").isin(*SOURCE_FIELDS).alias("expected"),
            F.col("n_objects").cast("long").alias("n_objects"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
    )


def field_completeness(records: DataFrame) -> DataFrame:
    """Per feed and source field: rows, NULLs, blanks and the filled share.

    One aggregation computes all sixteen fields; the result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for f in SOURCE_FIELDS:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"null__{f}"))
        aggs.append(F.count_if(F.col(f).isNotNull() & F.col(f).rlike(BLANK_PATTERN)).alias(f"blank__{f}"))
    stats = records.groupBy("feed").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"null__{f}").alias("n_null"), F.col(f"blank__{f}").alias("n_blank"))
            for f in SOURCE_FIELDS
        ]
    )
    total = F.col("total").cast("long")
    return stats.select("feed", total.alias("total"), F.explode(rows).alias("c")).select(
        "feed",
        "c.field",
        "total",
        F.col("c.n_null").cast("long").alias("n_null"),
        F.col("c.n_blank").cast("long").alias("n_blank"),
        F.when(total > 0, (total - F.col("c.n_null") - F.col("c.n_blank")) / total).alias("filled_ratio"),
    )


def city_variants(records: DataFrame) -> DataFrame:
    """Standardised (country, state, city) keys reached from two or more raw
    city spellings, with the spellings in code-point order.

    Distinct (key, spelling) pairs are found first, so even a city with a very
    large share of the rows reaches the final grouping as a few spellings.
    """
    raw = records.where(F.col("city").isNotNull()).withColumn("raw_city", F.col("city"))
    std = standardize(raw, F.lit(None)).select("country", "state", "city", "raw_city")
    pairs = std.dropDuplicates(["country", "state", "city", "raw_city"])
    return (
        pairs.groupBy("country", "state", "city")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("raw_city")).alias("variants"))
        .where(F.col("n_variants") >= 2)
        .select("country", "state", "city", F.col("n_variants").cast("long").alias("n_variants"), "variants")
    )


def encoding_quarantine(standardized: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standardised records whose text holds U+FFFD, naming the fields.

    ``keep`` names extra columns carried along (the raw record, say).
    """
    bad = F.array_compact(F.array(*[F.when(has_bad_encoding(F.col(c)), F.lit(c)) for c in ENCODING_CHECKED]))
    return (
        standardized.withColumn("bad_fields", bad)
        .where(F.size("bad_fields") > 0)
        .select(*SCAN_KEY, "id", "bad_fields", *(keep or []))
    )


def coordinate_issue(raw, bound: float):
    """NULL when fine or absent; else ``unparseable``, ``not_finite`` or ``out_of_range``."""

    def issue(value):
        finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        return (
            F.when(value.isNull(), F.lit("unparseable"))
            .when(~finite, F.lit("not_finite"))
            .when((value < -bound) | (value > bound), F.lit("out_of_range"))
        )

    # The lambda names the parsed value, so a filter on the issue parses a text once and not for every comparison.
    return F.when(raw.isNotNull(), F.transform(F.array(round_coordinate(raw)), issue)[0])


def coordinate_outliers(records: DataFrame) -> DataFrame:
    """Records whose raw coordinates are junk, not finite or out of range."""
    return (
        records.select(
            *SCAN_KEY,
            F.col("latitude").alias("latitude_raw"),
            F.col("longitude").alias("longitude_raw"),
            coordinate_issue(F.col("latitude"), 90.0).alias("latitude_issue"),
            coordinate_issue(F.col("longitude"), 180.0).alias("longitude_issue"),
        )
        .where(F.col("latitude_issue").isNotNull() | F.col("longitude_issue").isNotNull())
    )


def retained_records(dimension: DataFrame, current_ids: DataFrame) -> DataFrame:
    """Dimension rows whose id no current snapshot lists any more."""
    ids = current_ids.where(F.col("id").isNotNull()).select("id").distinct()
    return (
        dimension.where(F.col("id").isNotNull())
        .join(ids, "id", "left_anti")
        .select("id", "name", "country", "state", "ingestion_timestamp")
    )
