"""Building curate batches: scanned records to dimension-shaped rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.clean import standardize
from tapline.functions.flags import add_fingerprint, conform, quality_flags


def build_batch(records: DataFrame, as_of: Column, strict: bool = False, leading: list[str] | None = None) -> DataFrame:
    """Standardise, flag, hash and conform scanned records.

    ``leading`` names columns kept in front of the eighteen dimension columns
    (for example ``feed`` or the run key).
    """
    flagged = quality_flags(standardize(records, as_of, strict=strict), strict=strict)
    return conform(add_fingerprint(flagged, strict=strict), leading=leading)


def flagged_records(records: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Standardised records with the four quality flags; scan columns kept."""
    ts = as_of if as_of is not None else F.lit(None).cast("timestamp")
    return quality_flags(standardize(records, ts))
