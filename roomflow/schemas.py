"""Declared schemas of the input tables and of the published listing record."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType(
    [
        T.StructField("prefecture", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("prefecture", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("listing_page", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("fetch_ts", T.TimestampType()),
        T.StructField("is_probe", T.BooleanType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

ARCHIVE_PAGES = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SHARD_LINES = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "locations": LOCATIONS,
    "captures": CAPTURES,
    "captures_next": CAPTURES,
    "archive_pages": ARCHIVE_PAGES,
    "shard_lines": SHARD_LINES,
}

# Location key, page key and the capture columns that identify one fetch.
LOCATION_KEY = ["crawl_date", "prefecture", "city"]
PAGE_KEY = LOCATION_KEY + ["listing_page"]

# The published listing record, fields in published order.
RECORD_FIELDS = [
    ("schema_version", T.IntegerType()),
    ("source", T.StringType()),
    ("crawl_ts", T.StringType()),
    ("listing_page", T.IntegerType()),
    ("property_name", T.StringType()),
    ("location", T.StringType()),
    ("stations", T.ArrayType(T.StringType())),
    ("monthly_rent", T.StringType()),
    ("management_fee", T.StringType()),
    ("deposit", T.StringType()),
    ("gratuity", T.StringType()),
    ("apartment_floor", T.StringType()),
    ("madori", T.StringType()),
    ("menseki", T.StringType()),
    ("building_age", T.StringType()),
    ("building_type", T.StringType()),
    ("url", T.StringType()),
    ("url_key", T.StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
RECORD = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])

# Output columns of listing extraction: capture key and positions, then the
# record in the order the extraction reports it.
LISTING_COLUMNS = [
    "capture_id", "building_pos", "unit_pos", "crawl_date", "prefecture", "city",
    "schema_version", "source", "crawl_ts", "listing_page", "property_name", "location",
    "stations", "monthly_rent", "management_fee", "deposit", "gratuity", "apartment_floor",
    "madori", "menseki", "building_age", "building_type", "url", "url_key",
]
