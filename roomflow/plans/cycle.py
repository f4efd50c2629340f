"""The scheduled daily job: plan, audit, publish, archive, list, report.

For every seed place and crawl date it plans the result pages, audits the
attempts, publishes listing shards, archives pages, lists the published
objects and writes the worklist of what is still open, then reports per
place and date.  Every output is rebuilt from the whole input and replaced
as a unit, so a rerun on the same input leaves each output unchanged, and a
rerun after a stop midway completes it without duplicates.

Pages are parsed once and stored.  Records and the per-capture facts come from
there, and all other steps read those narrow facts, except the archive, which
copies page text.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import frontier as FR
from roomflow.plans.inputs import Inputs
from roomflow.plans.publishing import manifest, page_archive, publish_records
from roomflow.schemas import LOCATION_KEY
from roomflow.session import scratch_path
from roomflow.sources import storage as ST


def run_cycle(inp: Inputs, out: str) -> DataFrame:
    """Run every step, write the outputs under ``out``, return the report."""
    parsed = inp.store_parsed()
    facts = inp.facts.persist(StorageLevel.MEMORY_AND_DISK)
    frontier = inp.frontier.persist(StorageLevel.MEMORY_AND_DISK)
    ST.write_table(frontier, os.path.join(out, "frontier"), LOCATION_KEY)

    records = publish_records(parsed, inp.profile).persist(StorageLevel.MEMORY_AND_DISK)
    ST.write_listings(records, os.path.join(out, inp.profile.output_root), inp.raw_captures)
    ST.write_archive(page_archive(inp), os.path.join(out, "archive"))
    objects = manifest(inp).persist(StorageLevel.MEMORY_AND_DISK)
    ST.write_table(objects, os.path.join(out, "manifest"))
    worklist = FR.resume_worklist(inp.runs, frontier, inp.outcomes, inp.profile).persist(StorageLevel.MEMORY_AND_DISK)
    ST.write_table(worklist, os.path.join(out, "worklist"))

    page = LOCATION_KEY + ["listing_page"]
    plan = frontier.groupBy(*LOCATION_KEY).agg(
        F.first("total_pages").alias("total_pages"), F.first("pages_resolved").alias("pages_resolved")
    )
    written = (
        inp.latest.filter(F.col("published_capture_id").isNotNull()).select(*page)
        .join(frontier.select(*page), page, "left_semi")
    )
    gave_up = (
        inp.outcomes.filter(F.col("outcome") == "gave_up").select(*page).distinct()
        .join(frontier.select(*page), page, "left_semi")
        .join(written, page, "left_anti")
    )

    def per_loc(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias(name))

    report = (
        plan.join(per_loc(written, "pages_written"), LOCATION_KEY, "left")
        .join(per_loc(gave_up, "pages_gave_up"), LOCATION_KEY, "left")
        .join(per_loc(worklist, "pages_open"), LOCATION_KEY, "left")
        .join(per_loc(records, "records_published"), LOCATION_KEY, "left")
        .join(per_loc(objects, "objects"), LOCATION_KEY, "left")
    )

    def zero(c: str, t: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    result = report.select(
        *LOCATION_KEY, F.col("total_pages").cast("int"), "pages_resolved",
        zero("pages_written", "int"), zero("pages_gave_up", "int"), zero("pages_open", "int"),
        zero("records_published", "long"), zero("objects", "long"),
    )
    kept = result.persist(StorageLevel.MEMORY_AND_DISK)
    ST.write_table(kept, os.path.join(out, "report"))
    for df in (facts, frontier, records, objects, worklist):
        df.unpersist()
    return kept


def daily_crawl_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Plan, audit, publish, archive and list, then report per place and date."""
    return run_cycle(Inputs(spark, root), out or scratch_path(spark, "daily-cycle"))
