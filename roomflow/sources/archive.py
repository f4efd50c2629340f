"""The older whole-file page archive, read back into the capture form.

Each archived object holds the last attempt of one page; its key carries the
crawl date, place and page number.  Objects whose key does not follow the
layout (stray copies, temporary uploads) cannot be placed and are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.profile import DEFAULT_PROFILE, SiteProfile


def _key_pattern(profile: SiteProfile) -> str:
    root = profile.output_root.replace(".", r"\.")
    return (
        rf"^{root}/crawl_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/prefecture=([^/]*)/city=([^/]*)"
        r"/html/page-([0-9]+)\.html\.gz\z"
    )


def parse_archive_key(key, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Place, date and page from an archive object key (nulls when it does
    not follow the layout)."""
    pat = _key_pattern(profile)
    matched = key.rlike(pat)
    date = F.try_to_date(F.regexp_extract(key, pat, 1), "yyyy-MM-dd")
    page = F.regexp_extract(key, pat, 4).try_cast("int")
    ok = matched & date.isNotNull() & page.isNotNull() & (page >= 1)
    return {
        "ok": ok,
        "crawl_date": date,
        "prefecture": F.regexp_extract(key, pat, 2),
        "city": F.regexp_extract(key, pat, 3),
        "listing_page": page,
    }


def read_capture_archive(archive: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Archived pages in the capture form: run 0, fetch 1, not a probe, no
    status, fetched at the object's modification time, text kept exactly."""
    k = parse_archive_key(F.col("object_key"), profile)
    return archive.filter(k["ok"]).select(
        k["crawl_date"].alias("crawl_date"),
        k["prefecture"].alias("prefecture"),
        k["city"].alias("city"),
        k["listing_page"].alias("listing_page"),
        F.lit(0).cast("long").alias("run_id"),
        F.lit(1).cast("long").alias("fetch_seq"),
        F.col("modified_ts").alias("fetch_ts"),
        F.lit(False).alias("is_probe"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("html"),
    )


def archive_key_anomalies(archive: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Archived objects whose key cannot be placed, with the reason."""
    k = parse_archive_key(F.col("object_key"), profile)
    bad = archive.filter(~k["ok"])
    reason = (
        F.when(~F.col("object_key").rlike(_key_pattern(profile)), "key_layout")
        .when(k["crawl_date"].isNull(), "bad_date")
        .otherwise("bad_page")
    )
    return bad.select(
        "object_key",
        F.regexp_extract("object_key", r"([^/]*)$", 1).alias("file_name"),
        "modified_ts",
        reason.alias("reason"),
    )
