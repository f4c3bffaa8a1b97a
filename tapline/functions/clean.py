"""Record clean-up rules, each a column expression.

Only NULL means "missing" in the default rules: an empty string is a value.
The strict variants first turn blank text (empty or only U+0020 spaces) into
NULL and range-check coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent, or NaN / Infinity in any
# case with an optional sign; matched after surrounding white space is removed.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?infinity$"
NAN_PATTERN = r"(?i)^[+-]?nan$"
# Letters that the full mappings turn into several when capitalised, such as U+00DF.
UNCHANGED_LETTERS = "".join(chr(c) for c in range(0x80, 0xFB50) if len(chr(c).title()) > 1)
# A noncharacter, never part of a text, that takes the place of a word's first letter.
GUARD = "\ufdd0"
# Unicode white space around a coordinate.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Characters kept in a phone number: ASCII digits and plus signs.
PHONE_DROP = r"[^0-9+]"


def trim_text(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Trim spaces, lower-case, then capitalise the first letter after each space.

    Each letter maps to one letter: a final sigma gets no form of its own, and
    letters without a single capital stay as they are.
    """
    simple = F.translate(F.trim(c), "\u03a3\u0130", "\u03c3i")
    guarded = F.regexp_replace(simple, f"(^| )(?=[{UNCHANGED_LETTERS}])", f"$1{GUARD}")
    return F.translate(F.initcap(guarded), GUARD, "")


def resolve_state(current: Column, legacy: Column) -> Column:
    """The current state field, else the legacy one, title-cased."""
    return title_case(F.coalesce(current, legacy))


def compose_address(line1: Column, legacy_line1: Column, line2: Column, line3: Column) -> Column:
    """Join the non-NULL address parts with ``", "``; all NULL gives ``''``."""
    return F.concat_ws(", ", F.coalesce(line1, legacy_line1), line2, line3)


def normalize_phone(c: Column) -> Column:
    """Keep only ASCII digits and ``+``; NULL stays NULL."""
    return F.regexp_replace(c, PHONE_DROP, "")


def parse_coordinate(c: Column) -> Column:
    """Text to double: decimal numbers, NaN and Infinity; anything else NULL."""
    stripped = F.regexp_replace(c, EDGE_WHITESPACE, "")
    valid = stripped.rlike(NUMBER_PATTERN) | stripped.rlike(INFINITY_PATTERN)
    return F.when(stripped.rlike(NAN_PATTERN), F.lit(float("nan"))).when(valid, stripped.try_cast("double"))


def round_coordinate(c: Column) -> Column:
    """Parse a coordinate and round it half away from zero to 6 places."""
    return F.round(parse_coordinate(c), 6)


def in_range(c: Column, bound: float) -> Column:
    """True for finite values within [-bound, bound]."""
    return (~F.isnan(c)) & (c >= -bound) & (c <= bound)


def blank_to_null(c: Column) -> Column:
    """NULL for text that is empty or made only of U+0020 spaces."""
    return F.when(F.trim(c) != "", c)


def standardize(raw: DataFrame, as_of: Column, strict: bool = False) -> DataFrame:
    """Apply every clean-up rule to raw records in one projection.

    ``raw`` carries the sixteen source fields as text; other columns pass
    through. The result replaces them with the standardised venue columns and
    adds ``ingestion_timestamp``. With ``strict``, blank raw text counts as
    NULL and out-of-range or NaN coordinates become NULL.
    """

    def field(name: str) -> Column:
        col = F.col(name)
        return blank_to_null(col) if strict else col

    lat = round_coordinate(field("latitude"))
    lon = round_coordinate(field("longitude"))
    if strict:
        lat = F.when(in_range(lat, 90.0), lat)
        lon = F.when(in_range(lon, 180.0), lon)
    address = compose_address(field("address_1"), field("street"), field("address_2"), field("address_3"))
    if strict:
        address = F.when(
            F.coalesce(field("address_1"), field("street"), field("address_2"), field("address_3")).isNotNull(),
            address,
        )
    cleaned = {
        "id": field("id"),
        "name": trim_text(field("name")),
        "brewery_type": field("brewery_type"),
        "address": address,
        "postal_code": field("postal_code"),
        "city": title_case(field("city")),
        "state": resolve_state(field("state_province"), field("state")),
        "country": title_case(field("country")),
        "latitude": lat,
        "longitude": lon,
        "phone": normalize_phone(field("phone")),
        "website_url": field("website_url"),
        "ingestion_timestamp": as_of.cast("timestamp"),
    }
    raw_only = {"address_1", "address_2", "address_3", "street", "state_province"}
    keep = [c for c in raw.columns if c not in raw_only and c not in cleaned]
    return raw.select(*keep, *[expr.alias(name) for name, expr in cleaned.items()])
