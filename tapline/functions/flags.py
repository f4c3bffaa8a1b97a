"""Quality flags and the change fingerprint of standardised records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.schemas import (
    BUSINESS_COLUMNS,
    DIMENSION_COLUMNS,
    ENCODING_CHECKED,
    FINGERPRINT_SEPARATOR,
    REPLACEMENT_CHAR,
)


def has_bad_encoding(*columns: Column) -> Column:
    """True when any of the texts holds U+FFFD, found by one search over all of them."""
    return F.instr(F.concat_ws("", *columns), REPLACEMENT_CHAR) > 0


def quality_flags(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the four flags; bad rows are kept and marked, never repaired.

    ``has_address`` is always true by default because an all-NULL address is
    composed as ``''``; strict mode also treats a blank address as missing.
    """
    address_present = F.col("address").isNotNull()
    if strict:
        address_present = address_present & (F.trim(F.col("address")) != "")
    return df.withColumns(
        {
            "has_proper_encoding": ~has_bad_encoding(*map(F.col, ENCODING_CHECKED)),
            "has_geolocation": F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
            "has_address": address_present,
            "has_website": F.col("website_url").isNotNull(),
        }
    )


def fingerprint(strict: bool = False) -> Column:
    """Hex SHA-256 over the fifteen business columns.

    Default: each value cast to text with NULL as ``''``, joined by ``||``
    without escaping, so NULL and ``''`` hash alike. Strict: the JSON text of
    the values with NULLs written out, so every difference changes the hash.
    """
    if strict:
        payload = F.to_json(
            F.struct(*[F.col(c) for c in BUSINESS_COLUMNS]),
            {"ignoreNullFields": "false"},
        )
    else:
        payload = F.concat_ws(
            FINGERPRINT_SEPARATOR,
            *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in BUSINESS_COLUMNS],
        )
    return F.sha2(payload, 256)


def add_fingerprint(df: DataFrame, strict: bool = False) -> DataFrame:
    return df.withColumn("hash_merge", fingerprint(strict))


def conform(df: DataFrame, leading: list[str] | None = None) -> DataFrame:
    """Keep exactly the dimension's eighteen columns in table order.

    Selecting by name fails loudly on a missing column instead of filling it
    with NULL.
    """
    return df.select(*(leading or []), *DIMENSION_COLUMNS)
