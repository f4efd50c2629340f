"""Choose, per result page, the capture whose content is published.

The listing shards keep the records of the last attempt that had records (a
later empty attempt or rerun does not remove them).  Attempts after a page history's first
terminal attempt never count.

Pages are parsed where they are read.  The parsed rows are then shuffled
once, by page key: copies of one fetch, the attempts of one run's page
history and all runs of one page date land in the same partition, so copy
removal, attempt numbering and the final choice are windows over that one
partitioning, and no join back to the page bodies is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.operators import extract as X
from roomflow.operators.attempts import number_attempts
from roomflow.profile import DEFAULT_PROFILE, SiteProfile
from roomflow.schemas import PAGE_KEY
from roomflow.sources.tables import LOC_FILE, LOC_ROW


def classified_pages(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Non-probe captures parsed in place, with ``page_class``, ``n_records``
    and the parse itself (``buildings``, ``walk``, ``cut``) for record extraction."""
    body = F.col("html").isNotNull() & (F.col("html") != "")
    pages = captures.filter(~F.col("is_probe")).withColumn("_has_body", body)
    counted = X.page_counts(X.parse_pages(pages, profile))
    readable = F.col("_has_body") & ~F.col("is_soft_block")
    n_records = F.when(readable, F.col("n_records")).otherwise(0).cast("int")
    page_class = (
        F.when(F.col("is_soft_block"), "soft_block").when(n_records > 0, "ok").otherwise("empty")
    )
    return counted.withColumn("n_records", n_records).withColumn("page_class", page_class)


def _drop_copies(pages: DataFrame) -> DataFrame:
    if LOC_FILE in pages.columns:
        order = [F.col(LOC_FILE), F.col(LOC_ROW)]
    else:
        order = [F.lit(1)]
    w = Window.partitionBy(*PAGE_KEY, "capture_id").orderBy(*order)
    return pages.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def kept_attempts(classified: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Unique, numbered attempts up to each history's first terminal one,
    partitioned by page key."""
    by_page = classified.repartition(*PAGE_KEY)
    return number_attempts(_drop_copies(by_page), profile, by=PAGE_KEY + ["run_id"])


def published_pages(classified: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per page key, the kept attempt with records of the latest run and fetch."""
    kept = kept_attempts(classified, profile)
    order = F.when(F.col("n_records") > 0, F.struct("run_id", "fetch_seq", "capture_id"))
    best = F.max(order).over(Window.partitionBy(*PAGE_KEY))
    return kept.withColumn("_order", order).withColumn("_best", best).filter(
        F.col("_order") == F.col("_best")
    ).drop("_order", "_best")
