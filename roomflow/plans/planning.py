"""Jobs that plan crawls and report what remains to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import frontier as FR
from roomflow.operators import pages as P
from roomflow.plans.inputs import Inputs
from roomflow.schemas import LOCATION_KEY
from roomflow.session import scratch_path
from roomflow.sources import storage as ST


def plan_crawl_frontier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every result page to fetch per crawl date and seed place.

    The plan is written as a table (with each place and date's output
    directory) for the fetcher, partitioned by crawl date."""
    inp = Inputs(spark, root)
    plan = inp.frontier.withColumn(
        "partition_path", FR.partition_path(F.col("crawl_date"), F.col("prefecture"), F.col("city"), inp.profile)
    )
    kept = ST.persist_and_write(
        plan, lambda df: ST.write_table(df, out or scratch_path(spark, "frontier"), ["crawl_date"])
    )
    return kept.drop("partition_path")


def crawl_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per run: pages planned, written, given up, open; records; done."""
    inp = Inputs(spark, root)
    return FR.crawl_progress(inp.runs, inp.frontier, inp.outcomes)


def refetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Per run, planned pages not yet finished, with next attempt and delay."""
    inp = Inputs(spark, root)
    return FR.refetch_worklist(inp.runs, inp.frontier, inp.outcomes, inp.profile)


def resume_interrupted_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per place and date, the pages a resumed crawl still needs, written as
    a table for the fetcher.  It is rebuilt from all captures on every run,
    so a run after more captures arrive lists only what is still open."""
    inp = Inputs(spark, root)
    work = FR.resume_worklist(inp.runs, inp.frontier, inp.outcomes, inp.profile)
    return ST.persist_and_write(work, lambda df: ST.write_table(df, out or scratch_path(spark, "resume")))


def unresolved_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Places and dates whose page count never resolved, with probe evidence."""
    inp = Inputs(spark, root)
    unresolved = inp.frontier.filter(~F.col("pages_resolved")).select(*LOCATION_KEY).distinct()
    flags = inp.raw_captures.filter("is_probe").select(
        "capture_id", *LOCATION_KEY,
    ).dropDuplicates(["capture_id"])
    blocked = P.soft_block_flags(inp.pages.filter("is_probe"), inp.profile).select(
        "capture_id", "is_soft_block"
    ).dropDuplicates(["capture_id"])
    probes = flags.join(inp.probes.select("capture_id", "page_count"), "capture_id").join(blocked, "capture_id")
    g = probes.groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_probes"),
        F.array_sort(F.collect_set("page_count")).alias("counts_seen"),
        F.count_if("is_soft_block").cast("int").alias("n_blocked_probes"),
    )
    j = unresolved.join(g, LOCATION_KEY, "left")
    return j.select(
        *LOCATION_KEY,
        F.coalesce(F.col("n_probes"), F.lit(0)).cast("int").alias("n_probes"),
        F.coalesce(F.col("counts_seen"), F.array().cast("array<int>")).alias("counts_seen"),
        F.coalesce(F.col("n_blocked_probes"), F.lit(0)).cast("int").alias("n_blocked_probes"),
    )


def page_count_history(spark: SparkSession, root: str) -> DataFrame:
    """How each place's resolved page count moves between crawl dates."""
    return FR.page_count_history(Inputs(spark, root).frontier)


def missing_crawl_days(spark: SparkSession, root: str) -> DataFrame:
    """Seed places and days with no finished crawl."""
    inp = Inputs(spark, root)
    progress = FR.crawl_progress(inp.runs, inp.frontier, inp.outcomes)
    return FR.missing_crawl_days(inp.locations, inp.raw_captures.select("crawl_date"), progress)


def unplanned_pages(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages the plan does not hold."""
    inp = Inputs(spark, root)
    return FR.unplanned_pages(inp.keys, inp.frontier)
