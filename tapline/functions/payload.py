"""Classifying and decoding page payloads.

A status-200 page is usable only when its bytes are valid UTF-8 and hold
exactly one JSON value, and that value is an array. The checks run inside the
JVM: the body is wrapped as ``[ <body>, <hash of body> ]`` and parsed strictly
into a VARIANT. The parser stops at the end of the first complete value, so only
a body of exactly one value leaves the hash as the second and last element;
text after the value, two values or an empty body do not.

Kinds: ``error`` (status other than 200), ``invalid`` (unusable payload),
``end`` (an empty array) and ``data`` (a non-empty array).

The body is parsed once per row: the parsed value is projected on its own, and
the checks read that column (Catalyst keeps the projection apart rather than
inlining the parse into every reference).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.schemas import RAW_RECORD_DDL, SOURCE_FIELDS

#: A source field that holds a JSON number. The quotes are real ones: inside a text they would be escaped.
_NUMBER_FIELD = (
    '"(' + "|".join(SOURCE_FIELDS) + r')"([ \t\r\n]*:[ \t\r\n]*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])")

# A parsed value holds up to 128 MiB; larger bodies cannot be told from broken ones.
MAX_PARSED_BYTES = 120 * 1024 * 1024


def body_text(body: Column) -> Column:
    """The body bytes seen as text (no validation)."""
    return body.cast("string")


def numbers_as_text(body: Column) -> Column:
    """The body's text with the source fields' numbers put in quotes.

    A parsed number keeps its value but not its spelling (``1.50``, ``1e5``);
    as text it reads back as written. Whether the body is valid does not change.
    """
    text = body_text(body)
    return F.when(F.is_valid_utf8(text), F.regexp_replace(text, _NUMBER_FIELD, '"$1"$2"$3"')).otherwise(text)


def wrapped_json(text: Column) -> Column:
    """Strict parse of ``[text, hash of text]`` as VARIANT; NULL when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def holds_one_value(wrapped: Column, text: Column) -> Column:
    """Whether ``wrapped`` (from :func:`wrapped_json`) holds one JSON value and nothing after it."""
    return F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), F.lit(False))


def one_json_value(text: Column) -> Column:
    """The single JSON value of a short text as VARIANT; NULL when it holds anything else."""
    wrapped = wrapped_json(text)
    return F.when(holds_one_value(wrapped, text), F.try_variant_get(wrapped, "$[0]", "variant"))


def with_payload(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``kind``, ``reason``, ``n_records`` and ``elements`` for each row.

    ``reason`` is set for invalid payloads: ``not_utf8``, ``not_json``,
    ``not_array`` or ``too_large`` (beyond what a parsed value can hold). ``n_records`` is the array length for ``end`` and
    ``data``. ``elements`` holds the array's elements as VARIANTs.
    """
    ok = F.col(status) == 200
    parsed = df.withColumns(
        {
            "_utf8": F.is_valid_utf8(body_text(F.col(body))),
            "_w": F.when(ok, wrapped_json(body_text(F.col(body)))),
        }
    )
    checked = parsed.withColumns(
        {
            "_one": holds_one_value(F.col("_w"), body_text(F.col(body))),
            "elements": F.try_variant_get("_w", "$[0]", "array<variant>"),
        }
    ).drop("_w")
    reason = (
        F.when(~ok, F.lit(None).cast("string"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("_one") & (F.octet_length(F.col(body)) >= MAX_PARSED_BYTES), F.lit("too_large"))
        .when(~F.col("_one"), F.lit("not_json"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
    )
    with_reason = checked.withColumn("reason", reason).drop("_utf8", "_one")
    kind = (
        F.when(~ok, F.lit("error"))
        .when(F.col("reason").isNotNull(), F.lit("invalid"))
        .when(F.size("elements") == 0, F.lit("end"))
        .otherwise(F.lit("data"))
    )
    return with_reason.withColumn("kind", kind).withColumn(
        "n_records",
        F.when(F.col("kind").isin("end", "data"), F.size("elements")).cast("int"),
    )


def element_record(element: Column) -> Column:
    """The sixteen source fields of one array element as text.

    Strings give their decoded text, booleans ``true``/``false``, arrays and
    objects their compact JSON text, and JSON null or a missing key NULL. An
    element that is not an object gives a struct of sixteen NULLs.
    """
    return F.try_variant_get(element, "$", RAW_RECORD_DDL)


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value: string, number, null or other."""
    text = F.to_json(value)
    first = F.substring(text, 1, 1)
    return (
        F.when(first == '"', F.lit("string"))
        .when(first.rlike("^[-0-9]$"), F.lit("number"))
        .when(text == "null", F.lit("null"))
        .otherwise(F.lit("other"))
    )
