"""Jobs that publish listing shards and the page archive, and read back the
older archive and earlier shards.

Jobs that write take an output folder; when none is given they write under
the session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
names as a shared location.  Each returns the rows it wrote.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import attempts as A
from roomflow.operators import extract as X
from roomflow.operators import publish as PUB
from roomflow.operators.joins import broadcast_if_small, semi_join_small
from roomflow.plans.extraction import listings_from_pages
from roomflow.plans.inputs import Inputs
from roomflow.profile import DEFAULT_PROFILE, SiteProfile
from roomflow.schemas import LISTING_COLUMNS, LOCATION_KEY, PAGE_KEY
from roomflow.session import scratch_path
from roomflow.sources import archive as AR
from roomflow.sources import shards as SH
from roomflow.sources import storage as ST
from roomflow.sources import tables as T
from roomflow.sources.captures import spread, unique_captures


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else scratch_path(spark, name)


def _padded(page) -> F.Column:
    return F.format_string("%06d", page)


def archive_object_key(inp: Inputs) -> F.Column:
    return F.concat(
        F.lit(inp.profile.output_root + "/crawl_date="), F.date_format("crawl_date", "yyyy-MM-dd"),
        F.lit("/prefecture="), F.col("prefecture"), F.lit("/city="), F.col("city"),
        F.lit("/html/page-"), _padded(F.col("listing_page")), F.lit(".html.gz"),
    )


def shard_object_key(inp: Inputs) -> F.Column:
    return F.concat(
        F.lit(inp.profile.output_root + "/crawl_date="), F.date_format("crawl_date", "yyyy-MM-dd"),
        F.lit("/prefecture="), F.col("prefecture"), F.lit("/city="), F.col("city"),
        F.lit("/page-"), _padded(F.col("listing_page")), F.lit("-part-0000.jsonl.gz"),
    )


def publish_records(classified: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Records of the latest attempt with records of every page, from :func:`classified_pages`."""
    chosen = PUB.published_pages(classified, profile)
    rows = X.listing_rows(chosen, profile)
    return rows.select(
        "capture_id", F.col("building_pos").cast("int"), F.col("unit_pos").cast("int"),
        "crawl_date", "prefecture", "city", *X.record_columns(rows, "fetch_ts", profile),
    ).select(*LISTING_COLUMNS)


def published_listings(inp: Inputs) -> DataFrame:
    """Records of the latest attempt with records of every page."""
    return publish_records(PUB.classified_pages(inp.pages, inp.profile), inp.profile)


def publish_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish one set of records per page as partitioned gzip JSON lines."""
    inp = Inputs(spark, root)
    path = os.path.join(_out(spark, out, "published"), inp.profile.output_root)
    return ST.persist_and_write(published_listings(inp), lambda df: ST.write_listings(df, path, inp.raw_captures))


def publish_next_captures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the capture log, then its next file on top, and return the pages whose records changed.

    Every page is parsed once.  The second step rebuilds only places and dates
    with a changed page, from the captures of both files.
    """
    inp = Inputs(spark, root)
    path = os.path.join(_out(spark, out, "published-next"), inp.profile.output_root)
    both = inp.raw_captures.withColumn("first", F.lit(True)).unionByName(
        T.read_captures(spark, root, "captures_next").withColumn("first", F.lit(False))
    )
    parsed = PUB.classified_pages(spread(both), inp.profile).persist(StorageLevel.DISK_ONLY)
    before, after = parsed.where("first"), parsed

    def published(pages: DataFrame, prefix: str) -> DataFrame:
        facts = pages.select("capture_id", "run_id", *PAGE_KEY, "fetch_seq", "n_records", "page_class").dropDuplicates(["capture_id"])
        latest = A.latest_captures(A.attempt_log(facts, inp.profile)).where("published_capture_id is not null")
        return latest.select(*PAGE_KEY, F.col("published_capture_id").alias(f"{prefix}capture_id"), F.col("published_records").alias(f"{prefix}n_records"))

    joined = published(before, "prev_").join(published(after, ""), PAGE_KEY, "full")
    change = F.when(F.col("prev_capture_id").isNull(), "added").when(F.col("capture_id").isNull(), "removed").otherwise("replaced")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    changed = joined.where(~F.col("prev_capture_id").eqNullSafe(F.col("capture_id"))).select(
        *PAGE_KEY, change.alias("change"), "prev_capture_id", "capture_id", count("prev_n_records"), count("n_records")
    ).persist(StorageLevel.DISK_ONLY)

    ST.write_listings(publish_records(before, inp.profile), path, inp.raw_captures)
    rebuilt = changed.select(*LOCATION_KEY).distinct()
    ST.write_listings(publish_records(semi_join_small(after, rebuilt, LOCATION_KEY), inp.profile), path, rebuilt)
    parsed.unpersist()
    return changed


def page_archive(inp: Inputs) -> DataFrame:
    """Each page's last attempt, page text exactly as captured.

    The attempts are chosen from narrow facts; page texts are only filtered.
    """
    chosen = inp.latest.select(F.col("archive_capture_id").alias("capture_id"))
    last = semi_join_small(unique_captures(inp.raw_captures), chosen, ["capture_id"])
    return last.select(
        *PAGE_KEY, archive_object_key(inp).alias("object_key"), "capture_id", "run_id", "fetch_ts", "html"
    )


def write_page_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the raw text of each page's last attempt, partitioned."""
    inp = Inputs(spark, root)
    path = _out(spark, out, "archive")
    return ST.persist_and_write(page_archive(inp), lambda df: ST.write_archive(df, path))


def manifest(inp: Inputs) -> DataFrame:
    latest = inp.latest
    html = latest.select(
        archive_object_key(inp).alias("object_key"), F.lit("html").alias("kind"), *PAGE_KEY,
        F.lit(None).cast("int").alias("n_records"),
    )
    jsonl = latest.filter(F.col("published_capture_id").isNotNull()).select(
        shard_object_key(inp).alias("object_key"), F.lit("jsonl").alias("kind"), *PAGE_KEY,
        F.col("published_records").cast("int").alias("n_records"),
    )
    return html.unionByName(jsonl)


def publish_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Objects a crawl publishes: archived pages and listing shards."""
    return manifest(Inputs(spark, root))


# Expected result of read_capture_archive in plain SQL over the archive table.
READ_CAPTURE_ARCHIVE_SQL = r"""
WITH k AS (
  SELECT *,
    regexp_extract(object_key, '^data/raw/heyanavi/crawl_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/prefecture=([^/]*)/city=([^/]*)/html/page-([0-9]+)\.html\.gz$', 1) AS d,
    regexp_extract(object_key, '^data/raw/heyanavi/crawl_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/prefecture=([^/]*)/city=([^/]*)/html/page-([0-9]+)\.html\.gz$', 1) AS p,
    regexp_extract(object_key, '^data/raw/heyanavi/crawl_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/prefecture=[^/]*/city=([^/]*)/html/page-([0-9]+)\.html\.gz$', 1) AS c,
    TRY_CAST(regexp_extract(object_key, '^data/raw/heyanavi/crawl_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/prefecture=[^/]*/city=[^/]*/html/page-([0-9]+)\.html\.gz$', 1) AS INTEGER) AS n
  FROM archive_pages)
SELECT CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS crawl_date, p AS prefecture, c AS city, n AS listing_page,
       CAST(0 AS BIGINT) AS run_id, CAST(1 AS BIGINT) AS fetch_seq, modified_ts AS fetch_ts,
       false AS is_probe, CAST(NULL AS INTEGER) AS http_status, html
FROM k
WHERE d <> '' AND try_strptime(d, '%Y-%m-%d') IS NOT NULL AND n >= 1
"""


def read_capture_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The older page archive in the capture form; unusable keys set aside."""
    inp = Inputs(spark, root)
    archive = T.read_archive_pages(spark, root)
    quarantine = AR.archive_key_anomalies(archive, inp.profile)
    ST.write_table(quarantine, _out(spark, out, "archive-quarantine"))
    return AR.read_capture_archive(archive, inp.profile)


# Expected result of archive_key_anomalies in plain SQL over the archive table.
ARCHIVE_KEY_ANOMALIES_SQL = r"""
SELECT object_key, regexp_extract(object_key, '([^/]*)$', 1) AS file_name, modified_ts
FROM archive_pages
WHERE NOT (
  COALESCE(regexp_matches(object_key,
    '^data/raw/heyanavi/crawl_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/prefecture=[^/]*/city=[^/]*/html/page-[0-9]+\.html\.gz$'), false)
  AND COALESCE(try_strptime(regexp_extract(object_key, 'crawl_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')
               IS NOT NULL, false)
  AND COALESCE(TRY_CAST(regexp_extract(object_key, '/page-([0-9]+)\.html\.gz$', 1) AS INTEGER) >= 1, false))
"""


def archive_key_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Archived objects whose key does not follow the archive layout."""
    archive = T.read_archive_pages(spark, root)
    return AR.archive_key_anomalies(archive).select("object_key", "file_name", "modified_ts")


def archive_listings(inp: Inputs) -> DataFrame:
    pages = AR.read_capture_archive(T.read_archive_pages(inp.spark, inp.root), inp.profile)
    pages = pages.filter(X.readable()).withColumn("capture_id", F.lit(None).cast("long"))
    rows = listings_from_pages(pages, inp)
    return rows.select(
        *PAGE_KEY, "building_pos", "unit_pos",
        *[c for c in LISTING_COLUMNS if c not in ("capture_id", "building_pos", "unit_pos", *PAGE_KEY)],
    )


def extract_archive_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing records of the older archive, each page read as one capture."""
    return archive_listings(Inputs(spark, root))


def backfill_published_from_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish archive records in the live shard layout, leaving partitions
    that already hold shards untouched.  All records are returned, also those
    of partitions left as they were."""
    inp = Inputs(spark, root)
    path = os.path.join(_out(spark, out, "backfill"), inp.profile.output_root)
    rows = archive_listings(inp).withColumn("shard_key", shard_object_key(inp))
    existing = broadcast_if_small(ST.written_partitions(spark, path))
    cols = ["shard_key"] + [c for c in rows.columns if c != "shard_key"]
    return ST.persist_and_write(
        rows.select(*cols), lambda df: ST.write_listings(df.join(existing, LOCATION_KEY, "left_anti"), path)
    )


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return SH.validate_lines(T.read_shard_lines(spark, root))


def read_published_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed records of earlier shards; invalid lines go to a quarantine table."""
    validated = _validated(spark, root)
    base = _out(spark, out, "shards")
    ST.write_table(SH.quarantined_lines(validated), os.path.join(base, "quarantine"))
    records = SH.published_records(validated)
    return ST.persist_and_write(
        records, lambda df: ST.write_table(df, os.path.join(base, "records"), LOCATION_KEY)
    )


# The first failing check of every shard line in plain SQL (null when valid).
_SHARD_REASON_SQL = r"""
WITH l AS (
  SELECT *,
    regexp_matches(object_key, '^data/raw/heyanavi/crawl_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/prefecture=[^/]*/city=[^/]*/page-[0-9]+-part-0000\.jsonl\.gz$')
      AND try_strptime(regexp_extract(object_key, 'crawl_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') IS NOT NULL AS good_key,
    trim(line, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' AS blank,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM shard_lines),
t AS (
  SELECT *,
    CASE WHEN is_object THEN line END AS j
  FROM l),
u AS (
  SELECT *, json_type(j, '$.schema_version') AS t_version, json_type(j, '$.listing_page') AS t_page,
         json_type(j, '$.stations') AS t_stations
  FROM t),
r AS (
  SELECT *,
    CASE
      WHEN NOT good_key THEN 'bad_key'
      WHEN blank THEN 'blank'
      WHEN NOT is_object THEN 'not_json'
      WHEN t_version IS NULL OR t_version NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR CAST(json_extract(j, '$.schema_version') AS DOUBLE) <> 2 THEN 'wrong_version'
      WHEN list_bool_or([json_type(j, '$.' || f) IS NULL OR json_type(j, '$.' || f) = 'NULL'
                         FOR f IN ['schema_version', 'source', 'crawl_ts', 'listing_page', 'property_name',
                                   'location', 'stations', 'monthly_rent', 'management_fee', 'deposit',
                                   'gratuity', 'apartment_floor', 'madori', 'menseki', 'building_age',
                                   'building_type', 'url', 'url_key']]) THEN 'missing_field'
      WHEN t_version NOT IN ('UBIGINT', 'BIGINT') OR t_page NOT IN ('UBIGINT', 'BIGINT')
           OR t_stations <> 'ARRAY'
           OR NOT COALESCE(list_bool_and([json_type(x) = 'VARCHAR' FOR x IN json_extract(j, '$.stations[*]')]), true)
           OR list_bool_or([json_type(j, '$.' || f) <> 'VARCHAR'
                            FOR f IN ['source', 'crawl_ts', 'property_name', 'location', 'monthly_rent',
                                      'management_fee', 'deposit', 'gratuity', 'apartment_floor', 'madori',
                                      'menseki', 'building_age', 'building_type', 'url', 'url_key']]) THEN 'bad_type'
      WHEN sha1(json_extract_string(j, '$.url')) <> json_extract_string(j, '$.url_key') THEN 'url_key_mismatch'
    END AS reason
  FROM u)
"""

# Expected result of quarantined_shard_lines in plain SQL over the shard lines.
QUARANTINED_SHARD_LINES_SQL = _SHARD_REASON_SQL + """
SELECT object_key, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""

# Expected result of shard_validation_summary in plain SQL over the shard lines.
SHARD_VALIDATION_SUMMARY_SQL = _SHARD_REASON_SQL + r"""
SELECT CAST(try_strptime(NULLIF(regexp_extract(object_key, '(?:^|/)crawl_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), ''),
                         '%Y-%m-%d') AS DATE) AS crawl_date,
       COALESCE(reason, 'valid') AS result, COUNT(*) AS n_lines
FROM r GROUP BY ALL
"""


def quarantined_shard_lines(spark: SparkSession, root: str) -> DataFrame:
    """Shard lines failing validation, with the first failing check."""
    return SH.quarantined_lines(_validated(spark, root))


def shard_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shard lines per crawl date and validation result."""
    v = _validated(spark, root)
    return v.groupBy(
        SH.key_date(F.col("object_key")).alias("crawl_date"),
        F.coalesce(F.col("reason"), F.lit("valid")).alias("result"),
    ).agg(F.count(F.lit(1)).alias("n_lines"))


# Expected result of shard_duplicate_lines in plain SQL over the shard lines.
SHARD_DUPLICATE_LINES_SQL = """
WITH t AS (SELECT object_key, line_no, line FROM shard_lines WHERE trim(line, chr(32) || chr(9) || chr(10) || chr(13)) <> ''),
f AS (SELECT object_key, line, MIN(line_no) AS first_line_no, COUNT(*) AS n_copies FROM t GROUP BY object_key, line)
SELECT t.object_key, t.line_no, f.first_line_no, CAST(f.n_copies AS INTEGER) AS n_copies
FROM t JOIN f USING (object_key, line)
WHERE t.line_no > f.first_line_no
"""


def shard_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines repeating an earlier line of the same shard."""
    return SH.duplicate_lines(T.read_shard_lines(spark, root))
