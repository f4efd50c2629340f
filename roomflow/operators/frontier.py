"""Crawl planning: which result pages to fetch, and what is still open.

A crawl of a place on a date first probes page 1 until its pager shows a
page count other than 1, then fetches pages 1..N.  From the seed places and
the probes already captured these operators list every page to fetch, per
run the pages still open with their retry delay, and per place and date
what a resumed crawl still needs.

The plan has one row per (crawl date, seed place, page).  Seed places come
from a hand-kept list; :func:`seed_dates` pairs that list with the crawl
dates by broadcasting it after checking its size, so the capture-derived
side is never shuffled for it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.operators.attempts import retry_delay
from roomflow.profile import DEFAULT_PROFILE, SiteProfile

PLACE = ["prefecture", "city"]
LOC = ["crawl_date", "prefecture", "city"]

# Most seed places broadcast to every task that pairs them with dates.
SEED_PLACE_LIMIT = 1_000_000
PAGES_AT_ONCE = 10_000


def seed_places(locations: DataFrame) -> DataFrame:
    """Distinct (prefecture, city) pairs of the seed list, strings as stored."""
    return locations.select(*PLACE).distinct()


def _broadcast_if_small(small: DataFrame, limit: int) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``limit`` rows
    (counted, not estimated); otherwise left for a partitioned join."""
    if small.limit(limit + 1).count() <= limit:
        return F.broadcast(small)
    return small


def seed_dates(places: DataFrame, dates: DataFrame) -> DataFrame:
    """Every seed place on every date (the plan's row space).

    ``dates`` has one column ``crawl_date``.  A seed list is small (checked),
    so it is broadcast and the pairing runs where the dates are; a seed list
    beyond the limit is paired without broadcasting.
    """
    return dates.join(_broadcast_if_small(places, SEED_PLACE_LIMIT), how="cross")


def page_url(prefecture: Column, city: Column, page: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """URL of a result page: the profile's template filled in, unescaped."""
    template = profile.origin + profile.page_path
    parts: list[Column] = []
    values = {"prefecture": prefecture, "city": city, "page": page.cast("string")}
    for piece in re.split(r"(\{prefecture\}|\{city\}|\{page\})", template):
        if piece.startswith("{") and piece.endswith("}") and piece[1:-1] in values:
            parts.append(values[piece[1:-1]])
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def partition_path(crawl_date: Column, prefecture: Column, city: Column,
                   profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Output directory of a place and date: root/crawl_date=D/prefecture=P/city=C."""
    return F.concat(
        F.lit(profile.output_root + "/crawl_date="), F.date_format(crawl_date, "yyyy-MM-dd"),
        F.lit("/prefecture="), prefecture, F.lit("/city="), city,
    )


def resolved_counts(probes: DataFrame) -> DataFrame:
    """Per place and date, the first probe count other than 1 (by run, then
    fetch order), or null when every probe read 1."""
    first = F.min_by(
        F.col("page_count"),
        F.when(F.col("page_count") != 1, F.struct("run_id", "fetch_seq", "capture_id")),
    )
    return probes.groupBy(*LOC).agg(first.alias("total_pages"))


def plan_frontier(locations: DataFrame, dates: DataFrame, probes: DataFrame,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every page to fetch per crawl date and seed place.

    With no count other than 1 the place gets page 1 only and
    ``pages_resolved`` false; a resolved count below 1 lists no pages.
    """
    space = seed_dates(seed_places(locations), dates)
    counts = resolved_counts(probes)
    joined = space.join(counts, LOC, "left")
    resolved = F.col("total_pages").isNotNull()
    places = joined.select(*LOC, F.coalesce("total_pages", F.lit(1)).cast("long").alias("total"), resolved.alias("pages_resolved"))
    # Page numbers are made in blocks, dealt to the tasks: a pager may show billions of pages.
    last = F.floor((F.col("total") - 1) / PAGES_AT_ONCE)
    blocks = places.where("total >= 1").select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    blocks = blocks.repartition(int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions")), *LOC, "block")
    first = F.col("block") * PAGES_AT_ONCE + 1
    planned = blocks.select(
        *LOC, F.col("total").cast("int").alias("total_pages"), "pages_resolved",
        F.explode(F.sequence(first, F.least(first + PAGES_AT_ONCE - 1, "total"))).alias("listing_page"),
    ).withColumn("listing_page", F.col("listing_page").cast("int"))
    return planned.select(
        *LOC, "listing_page", "total_pages", "pages_resolved",
        page_url(F.col("prefecture"), F.col("city"), F.col("listing_page"), profile).alias("page_url"),
    )


def runs(keys: DataFrame) -> DataFrame:
    """One row per run_id with its crawl date and place (fixed per run)."""
    return keys.groupBy("run_id").agg(
        F.first("crawl_date").alias("crawl_date"),
        F.first("prefecture").alias("prefecture"),
        F.first("city").alias("city"),
    )


def crawl_progress(run_table: DataFrame, frontier: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per run: planned pages, written, given up, open, records, done."""
    totals = frontier.groupBy(*LOC).agg(F.count(F.lit(1)).cast("int").alias("total_pages"))
    planned_outcomes = outcomes.join(
        frontier.select(*LOC, "listing_page"), LOC + ["listing_page"], "left_semi"
    )
    per_run = planned_outcomes.groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "written").cast("int").alias("pages_written"),
        F.count_if(F.col("outcome") == "gave_up").cast("int").alias("pages_gave_up"),
        F.sum(F.when(F.col("outcome") == "written", F.col("n_records")).otherwise(0)).cast("long").alias("records_written"),
    )
    j = run_table.join(totals, LOC, "left").join(per_run, "run_id", "left")
    total = F.coalesce(F.col("total_pages"), F.lit(0))
    written = F.coalesce(F.col("pages_written"), F.lit(0))
    gave_up = F.coalesce(F.col("pages_gave_up"), F.lit(0))
    open_pages = total - written - gave_up
    return j.select(
        "run_id", *LOC,
        total.cast("int").alias("total_pages"),
        written.cast("int").alias("pages_written"),
        gave_up.cast("int").alias("pages_gave_up"),
        open_pages.cast("int").alias("pages_open"),
        F.coalesce(F.col("records_written"), F.lit(0)).cast("long").alias("records_written"),
        ((open_pages == 0) & (total > 0)).alias("done"),
    )


def _next_attempt(profile: SiteProfile) -> list[Column]:
    pending = F.col("last_attempt").isNotNull()
    return [
        F.when(pending, F.col("last_attempt") + 1).otherwise(1).cast("int").alias("next_attempt"),
        F.when(pending, retry_delay(F.col("last_attempt"), profile)).cast("double").alias("delay_s"),
    ]


def refetch_worklist(run_table: DataFrame, frontier: DataFrame, outcomes: DataFrame,
                     profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per run, the planned pages it has not finished, with retry timing."""
    finished = outcomes.filter(F.col("outcome").isin("written", "gave_up")).select("run_id", "listing_page")
    pending = outcomes.filter(F.col("outcome") == "pending").select("run_id", "listing_page", "last_attempt")
    todo = (
        run_table.join(frontier.select(*LOC, "listing_page", "page_url"), LOC)
        .join(finished, ["run_id", "listing_page"], "left_anti")
        .join(pending, ["run_id", "listing_page"], "left")
    )
    return todo.select(
        "run_id", *LOC, "listing_page", "page_url", *_next_attempt(profile)
    )


def resume_worklist(run_table: DataFrame, frontier: DataFrame, outcomes: DataFrame,
                    profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per place and date with a run: planned pages no run finished, to be
    resumed by the latest run."""
    latest = run_table.groupBy(*LOC).agg(F.max("run_id").alias("resume_run_id"))
    finished = outcomes.filter(F.col("outcome").isin("written", "gave_up")).select(*LOC, "listing_page")
    pending = outcomes.filter(F.col("outcome") == "pending").select(
        F.col("run_id").alias("resume_run_id"), "listing_page", "last_attempt"
    )
    todo = (
        frontier.select(*LOC, "listing_page", "page_url")
        .join(latest, LOC)
        .join(finished, LOC + ["listing_page"], "left_anti")
        .join(pending, ["resume_run_id", "listing_page"], "left")
    )
    return todo.select(*LOC, "listing_page", "page_url", "resume_run_id", *_next_attempt(profile))


def unplanned_pages(keys: DataFrame, frontier: DataFrame) -> DataFrame:
    """Captured pages outside the plan."""
    groups = keys.filter(~F.col("is_probe")).groupBy(*LOC, "listing_page").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.countDistinct("run_id").cast("int").alias("n_runs"),
    )
    outside = groups.join(frontier.select(*LOC, "listing_page"), LOC + ["listing_page"], "left_anti")
    totals = frontier.groupBy(*LOC).agg(F.first("total_pages").alias("total_pages"))
    j = outside.join(totals, LOC, "left")
    return j.select(
        *LOC, "listing_page", "n_captures", "n_runs", F.col("total_pages").cast("int"),
        F.when(F.col("total_pages").isNull(), "not_planned_place").otherwise("beyond_total").alias("reason"),
    )


def page_count_history(frontier: DataFrame) -> DataFrame:
    """Resolved page counts per place over its crawl dates."""
    counts = frontier.filter("pages_resolved").groupBy(*LOC).agg(F.first("total_pages").alias("total_pages"))
    w = Window.partitionBy(*PLACE).orderBy("crawl_date")
    return counts.select(
        *PLACE, "crawl_date", F.col("total_pages").cast("int"),
        F.lag("crawl_date").over(w).alias("prev_crawl_date"),
        F.lag("total_pages").over(w).cast("int").alias("prev_total_pages"),
    ).withColumn("delta", (F.col("total_pages") - F.col("prev_total_pages")).cast("int"))


def missing_crawl_days(locations: DataFrame, keys: DataFrame, progress: DataFrame) -> DataFrame:
    """Seed places and days (smallest to largest crawl date) with no finished run."""
    bounds = keys.agg(F.min("crawl_date").alias("lo"), F.max("crawl_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("crawl_date"))
    space = seed_dates(seed_places(locations), days)
    done = progress.filter("done").select(*LOC).distinct()
    n_runs = progress.groupBy(*LOC).agg(F.count(F.lit(1)).cast("int").alias("n_runs"))
    missing = space.join(done, LOC, "left_anti").join(n_runs, LOC, "left")
    n = F.coalesce(F.col("n_runs"), F.lit(0))
    return missing.select(
        *PLACE, "crawl_date", n.cast("int").alias("n_runs"),
        F.when(n == 0, "no_run").otherwise("unfinished").alias("reason"),
    )
