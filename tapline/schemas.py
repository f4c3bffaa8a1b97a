"""Column lists, schemas and fixed settings shared by every job.

The landing zone holds one row per page fetch attempt; the dimension holds one
row per venue; the aggregate holds one row per location and venue type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keys that identify a run, a page of a run and a fetch attempt of a page.
RUN_KEY = ["feed", "ingestion_date", "run_id"]
PAGE_KEY = RUN_KEY + ["page"]
ATTEMPT_KEY = PAGE_KEY + ["attempt"]

# The sixteen source fields read from every record, in source order.
SOURCE_FIELDS = [
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "street",
    "city",
    "state_province",
    "state",
    "postal_code",
    "country",
    "latitude",
    "longitude",
    "phone",
    "website_url",
]

# Records are read with every field as text, never with inferred types.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in SOURCE_FIELDS])
RAW_RECORD_DDL = "struct<" + ", ".join(f"`{f}`: string" for f in SOURCE_FIELDS) + ">"

# The four quality flags; True always means "good".
FLAG_COLUMNS = ["has_proper_encoding", "has_geolocation", "has_address", "has_website"]

# Text fields checked for the Unicode replacement character U+FFFD.
ENCODING_CHECKED = ["name", "address", "country", "city", "state"]
REPLACEMENT_CHAR = "�"

# Business columns hashed into the change fingerprint, in hash order.
BUSINESS_COLUMNS = [
    "name",
    "brewery_type",
    "address",
    "postal_code",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
    "phone",
    "website_url",
    "has_proper_encoding",
    "has_geolocation",
    "has_address",
    "has_website",
]
FINGERPRINT_SEPARATOR = "||"

# The dimension table, in table order.
DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("phone", T.StringType()),
        T.StructField("website_url", T.StringType()),
        T.StructField("has_proper_encoding", T.BooleanType()),
        T.StructField("has_geolocation", T.BooleanType()),
        T.StructField("has_address", T.BooleanType()),
        T.StructField("has_website", T.BooleanType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("hash_merge", T.StringType()),
    ]
)
DIMENSION_COLUMNS = DIMENSION_SCHEMA.names

# The published aggregate, in table order; its grain is the first four columns.
LOCATION_KEYS = ["country", "state", "city", "brewery_type"]
AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("brewery_count", T.LongType()),
        T.StructField("last_update", T.TimestampType()),
    ]
)

# One row per committed run: the commit record of the landing zone.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("total_pages", T.LongType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("api_url", T.StringType()),
        T.StructField("finished_at_utc", T.TimestampType()),
    ]
)

#: The commit record as stored: with the attempt at each page, from page 1 on, that the totals count.
LEDGER_SCHEMA = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("page_attempts", T.ArrayType(T.IntegerType()))])

# Flag failure tolerances of the silver gates, in gate order: the largest
# share of FALSE values a batch may hold and still pass.
FLAG_TOLERANCES = [
    ("has_geolocation", 0.40),
    ("has_address", 0.05),
    ("has_website", 0.60),
    ("has_proper_encoding", 0.01),
]

# Grouping keys whose NULLs the aggregate gate warns about (city is not one).
NULL_KEY_WARN_COLUMNS = ["country", "state", "brewery_type"]

# Days raw runs are kept when a feed sets no retention of its own.
DEFAULT_RETENTION_DAYS = 30

# Fetch settings of the paged source.
FETCH_ATTEMPTS = 3
FETCH_PAUSE_SECONDS = 2.0
FETCH_TIMEOUT_SECONDS = 30.0

# Marker file names of the landing zone.
SUCCESS_MARKER = "_SUCCESS"
LATEST_MARKER = "_LATEST"

# Characters removed around a day pointer's text.
POINTER_WHITESPACE = " \t\r\n"
