"""Per-capture facts: what each logged fetch held, without its page body.

Every capture is read once, in the scan stage: its title and block flag,
the pager count of a probe, and for a readable page the number of records
extraction yields, its unit counts and where it aborted.  The result is one
narrow row per capture, cheap to shuffle, which the audit, planning and
publishing jobs aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.functions import markup as M
from roomflow.operators import extract as X
from roomflow.profile import DEFAULT_PROFILE, SiteProfile
from roomflow.sources.captures import KEY_COLUMNS

FACT_COLUMNS = KEY_COLUMNS + [
    "is_soft_block", "readable", "n_records", "units_total", "units_skipped", "aborted",
    "abort_building_pos", "abort_unit_pos", "abort_reason", "page_class",
]


def soft_block_flags(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Title and block flag of every capture (probes included)."""
    titled = captures.select(*[c for c in captures.columns if c != "html"], X.page_title(F.col("html")).alias("title"))
    return titled.withColumn("is_soft_block", X.soft_block(F.col("title"), profile))


def probe_counts(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Pager count of every probe capture; 1 when it cannot be read."""
    probes = captures.filter(F.col("is_probe"))
    count = X.pager_count(M.clean_page(F.col("html")), profile)
    return probes.select(*[c for c in captures.columns if c != "html"], count.alias("page_count"))


def page_facts(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per non-probe input row (copies not removed) with its facts.

    ``page_class``: ``soft_block`` for a block page, ``ok`` when extraction
    yields records, ``empty`` otherwise (no body, errors, look-alikes).
    """
    body = F.col("html").isNotNull() & (F.col("html") != "")
    pages = captures.filter(~F.col("is_probe")).withColumn("_has_body", body)
    return parsed_facts(X.page_counts(X.parse_structure(pages, profile)))


def parsed_facts(counted: DataFrame) -> DataFrame:
    """The rows of :func:`page_facts` from pages that are parsed and counted already."""
    readable = (~F.col("is_probe")) & F.col("_has_body") & ~F.col("is_soft_block")
    n_records = F.when(readable, F.col("n_records")).otherwise(0)
    page_class = (
        F.when(F.col("is_soft_block"), "soft_block")
        .when(n_records > 0, "ok")
        .otherwise("empty")
    )
    keep = [c for c in counted.columns if c in KEY_COLUMNS or c.startswith("_loc")]
    return counted.select(
        *keep,
        F.col("is_soft_block"),
        readable.alias("readable"),
        n_records.cast("int").alias("n_records"),
        F.when(readable, F.col("units_total")).otherwise(0).cast("int").alias("units_total"),
        F.when(readable, F.col("units_skipped")).otherwise(0).cast("int").alias("units_skipped"),
        (readable & (F.col("cut") > 0)).alias("aborted"),
        F.when(readable, F.col("_abort.building_pos")).alias("abort_building_pos"),
        F.when(readable, F.col("_abort.unit_pos")).alias("abort_unit_pos"),
        F.when(readable, F.col("_abort.reason")).alias("abort_reason"),
        page_class.alias("page_class"),
    )


def unique_facts(facts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per capture_id of the given fact columns (copies are equal)."""
    cols = list(dict.fromkeys(["capture_id"] + columns))
    return facts.select(*cols).dropDuplicates(["capture_id"])


def is_http_error(status: Column) -> Column:
    return status.between(400, 599)
