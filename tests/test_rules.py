"""Edge cases of the clean-up rules, flags, hash and payload checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tapline.functions import clean
from tapline.functions.flags import add_fingerprint, quality_flags
from tapline.functions.payload import with_payload
from tapline.schemas import SOURCE_FIELDS


def raw(spark, **values):
    row = {f: values.get(f) for f in SOURCE_FIELDS}
    return spark.createDataFrame([row], ", ".join(f"{f} string" for f in SOURCE_FIELDS))


def std(spark, strict=False, **values):
    df = clean.standardize(raw(spark, **values), F.lit("2024-04-01 00:00:00"), strict=strict)
    return quality_flags(df, strict=strict).first()


def test_trim_keeps_tabs_and_case(spark):
    assert std(spark, name="  Ale\t ").name == "Ale\t"
    assert std(spark, name="   ").name == ""


def test_title_case_splits_on_spaces_only(spark):
    r = std(spark, city=" wINSTON-salem ", country="NSW")
    assert (r.city, r.country) == ("Winston-salem", "Nsw")
    assert std(spark, city="o'dara").city == "O'dara"


def test_state_prefers_current_field_even_when_empty(spark):
    assert std(spark, state_province="", state="ohio").state == ""
    assert std(spark, state_province=None, state=" ohio").state == "Ohio"
    assert std(spark).state is None


def test_address_composition(spark):
    r = std(spark)
    assert r.address == "" and r.has_address is True
    assert std(spark, address_1="", address_2="x").address == ", x"
    assert std(spark, street="1 Side St", address_3="Floor 2").address == "1 Side St, Floor 2"


def test_strict_blanks_count_as_missing(spark):
    r = std(spark, strict=True)
    assert r.address is None and r.has_address is False
    assert std(spark, strict=True, state_province="  ", state="ohio").state == "Ohio"
    assert std(spark, strict=True, website_url="").has_website is False


def test_phone_keeps_digits_and_plus(spark):
    assert std(spark, phone="+1 (555) 010-2 x9").phone == "+155501029"
    assert std(spark, phone="n/a").phone == ""
    assert std(spark).phone is None
    assert std(spark, phone="٣١٢").phone == ""  # Arabic-Indic digits are not ASCII digits


@pytest.mark.parametrize(
    "text,expected",
    [
        ("0.0001245", 0.000125),
        ("n/a", None),
        ("", None),
        (" 45.1234567 ", 45.123457),
        (" -12.5\t", -12.5),
        ("412.3", 412.3),
        ("1e2", 100.0),
        ("+Infinity", math.inf),
        ("1.5d", None),
        ("0x10", None),
        ("inf", None),
    ],
)
def test_coordinates(spark, text, expected):
    got = std(spark, latitude=text, longitude="1").latitude
    assert got == expected


def test_nan_counts_as_location_but_not_in_strict(spark):
    r = std(spark, latitude="NaN", longitude="1")
    assert math.isnan(r.latitude) and r.has_geolocation is True
    s = std(spark, strict=True, latitude="NaN", longitude="1")
    assert s.latitude is None and s.has_geolocation is False
    assert std(spark, strict=True, latitude="91", longitude="1").has_geolocation is False


def test_encoding_flag(spark):
    assert std(spark, city="Bad�").has_proper_encoding is False
    assert std(spark, website_url="x�").has_proper_encoding is True


def test_hash_ignores_null_versus_empty_and_timestamp(spark):
    a = clean.standardize(raw(spark, id="1", phone=None), F.lit("2024-01-01").cast("timestamp"))
    b = clean.standardize(raw(spark, id="2", phone=""), F.lit("2025-01-01").cast("timestamp"))
    ha = add_fingerprint(quality_flags(a)).first().hash_merge
    hb = add_fingerprint(quality_flags(b)).first().hash_merge
    assert ha == hb
    sa = add_fingerprint(quality_flags(a, strict=True), strict=True).first().hash_merge
    sb = add_fingerprint(quality_flags(b, strict=True), strict=True).first().hash_merge
    assert sa != sb and len(sa) == 64


@pytest.mark.parametrize(
    "body,kind,n",
    [
        (b"[]", "end", 0),
        (b"[]\n", "end", 0),
        (b'[{"id": "a"}, {"id": "b"}]', "data", 2),
        (b"[{", "invalid", None),
        (b'{"message": "x"}', "invalid", None),
        (b"[1] x", "invalid", None),
        (b"[1] [2]", "invalid", None),
        (b"", "invalid", None),
        (b"null", "invalid", None),
        (b'["\xff"]', "invalid", None),
        (b"[NaN]", "invalid", None),
    ],
)
def test_payload_kinds(spark, body, kind, n):
    df = spark.createDataFrame([(200, bytearray(body))], "status int, body binary")
    r = with_payload(df).first()
    assert (r.kind, r.n_records) == (kind, n)


def test_error_status_is_error(spark):
    df = spark.createDataFrame([(503, bytearray(b"[]"))], "status int, body binary")
    assert with_payload(df).first().kind == "error"


@pytest.mark.parametrize(
    "body",
    [b"[]", b" [ ] \n", b"[\t]", b"[\r\n]", b"[1]", b"[] x", b"", b"[", b"]", b"[[]]", b"\xa0[]", b"[]\xff"],
)
def test_empty_array_pattern_agrees_with_parser(spark, body):
    from tapline.sources.records import EMPTY_ARRAY_PATTERN

    df = spark.createDataFrame([(200, bytearray(body))], "status int, body binary")
    r = with_payload(df).select(
        (F.col("kind") == "end").alias("parsed"), F.col("body").cast("string").rlike(EMPTY_ARRAY_PATTERN).alias("pattern")
    ).first()
    assert r.parsed == r.pattern
