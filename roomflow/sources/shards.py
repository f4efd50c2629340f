"""Earlier published listing shards, read back from their text lines.

Every line is validated; checks run in a fixed order and the first failure is
the line's quarantine reason:

``bad_key``          the object key is not a listing shard key of the layout
``blank``            the line is empty or only white space
``not_json``         the line is not one JSON object
``wrong_version``    ``schema_version`` is not the number 2
``missing_field``    one of the 18 record fields is absent or null
``bad_type``         a field has the wrong JSON type
``url_key_mismatch`` ``url_key`` is not the SHA-1 of ``url``

JSON is parsed into Spark's VARIANT type, which keeps each value's JSON type,
so type checks and escaped text need no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.profile import DEFAULT_PROFILE, SiteProfile
from roomflow.schemas import RECORD_COLUMNS

REASONS = ["bad_key", "blank", "not_json", "wrong_version", "missing_field", "bad_type", "url_key_mismatch"]
_INTEGER_FIELDS = ("schema_version", "listing_page")
_STRING_FIELDS = [c for c in RECORD_COLUMNS if c not in _INTEGER_FIELDS + ("stations",)]


def _key_pattern(profile: SiteProfile) -> str:
    root = profile.output_root.replace(".", r"\.")
    return (
        rf"^{root}/crawl_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/prefecture=([^/]*)/city=([^/]*)"
        r"/page-([0-9]+)-part-0000\.jsonl\.gz\z"
    )


def key_date(key: Column) -> Column:
    """The valid date of the key's crawl_date= segment, or null."""
    raw = F.regexp_extract(key, r"(?:^|/)crawl_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1)
    return F.try_to_date(F.when(raw != "", raw), "yyyy-MM-dd")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def validate_lines(lines: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every shard line with its parse, key fields and ``reason`` (null when valid)."""
    pat = _key_pattern(profile)
    key = F.col("object_key")
    date = F.try_to_date(F.regexp_extract(key, pat, 1), "yyyy-MM-dd")
    good_key = key.rlike(pat) & date.isNotNull()
    staged = lines.select(
        "*",
        good_key.alias("_good_key"),
        date.alias("_date"),
        F.regexp_extract(key, pat, 2).alias("_prefecture"),
        F.regexp_extract(key, pat, 3).alias("_city"),
        F.try_parse_json("line").alias("_v"),
    )
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    version_type = _type(v, "schema_version")
    numeric = version_type.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$")
    version_is_two = F.coalesce(numeric & (F.try_variant_get(v, "$.schema_version", "double") == 2.0), F.lit(False))
    missing = F.lit(False)
    for name in RECORD_COLUMNS:
        f = _field(v, name)
        missing = missing | f.isNull() | F.is_variant_null(f)
    bad_type = ~_type(v, "schema_version").isin("BIGINT") | ~_type(v, "listing_page").isin("BIGINT")
    bad_type = bad_type | ~_type(v, "stations").isin("ARRAY<STRING>", "ARRAY<VOID>")
    texts = F.try_variant_get(v, "$.stations", "array<variant>")
    bad_type = bad_type | F.exists(texts, lambda t: F.coalesce(F.schema_of_variant(t) != "STRING", F.lit(True)))
    # A page number that no INT column holds is of the wrong type, too.
    bad_type = bad_type | F.try_variant_get(v, "$.listing_page", "int").isNull()
    for name in _STRING_FIELDS:
        bad_type = bad_type | (_type(v, name) != "STRING")
    url = F.try_variant_get(v, "$.url", "string")
    url_key = F.try_variant_get(v, "$.url_key", "string")
    blank = F.regexp_replace("line", r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "") == ""
    reason = (
        F.when(~F.col("_good_key"), "bad_key")
        .when(blank, "blank")
        .when(v.isNull() | ~is_object, "not_json")
        .when(~version_is_two, "wrong_version")
        .when(missing, "missing_field")
        .when(bad_type, "bad_type")
        .when(F.sha1(url) != url_key, "url_key_mismatch")
    )
    return staged.withColumn("reason", reason)


def published_records(validated: DataFrame) -> DataFrame:
    """Typed records of the valid lines, place and date from the key."""
    v = F.col("_v")
    fields = []
    for name in RECORD_COLUMNS:
        if name in _INTEGER_FIELDS:
            fields.append(F.try_variant_get(v, f"$.{name}", "int").alias(name))
        elif name == "stations":
            fields.append(F.variant_get(v, "$.stations", "array<string>").alias(name))
        else:
            fields.append(F.variant_get(v, f"$.{name}", "string").alias(name))
    return validated.filter(F.col("reason").isNull()).select(
        "object_key", "line_no",
        F.col("_date").alias("crawl_date"),
        F.col("_prefecture").alias("prefecture"),
        F.col("_city").alias("city"),
        *fields,
    )


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Lines that fail validation, with the first failing check."""
    return validated.filter(F.col("reason").isNotNull()).select("object_key", "line_no", "reason", "line")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines repeating an earlier line of the same shard (blank lines aside)."""
    blank = F.regexp_replace("line", r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "") == ""
    text = lines.filter(~blank).select("object_key", "line_no", "line")
    firsts = text.groupBy("object_key", "line").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).cast("int").alias("n_copies")
    )
    return (
        text.join(firsts, ["object_key", "line"])
        .filter(F.col("line_no") > F.col("first_line_no"))
        .select("object_key", "line_no", "first_line_no", "n_copies")
    )
