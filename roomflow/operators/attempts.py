"""Attempt histories of result pages, and the retry decisions over them.

A crawler fetches each result page until it yields records, retrying after a
soft block or an empty page; an empty page is given up after the attempt
limit, while blocks are retried without limit.  Given the capture facts
(one narrow row per capture, see :mod:`roomflow.operators.pages`) these
operators number the attempts of each page within each run, cut every
history at its first terminal attempt, and derive outcomes, the capture each
output keeps, and retry costs.

All windows and groupings here run over narrow key rows; page bodies never
take part in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.profile import DEFAULT_PROFILE, SiteProfile
from roomflow.schemas import LOCATION_KEY, PAGE_KEY

HISTORY = ["run_id", "listing_page"]
FETCHES_AT_ONCE = 100_000


def number_attempts(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                    by: list[str] = HISTORY) -> DataFrame:
    """Add ``attempt`` and ``terminal`` and keep attempts up to the first
    terminal one of each history.

    ``by`` names the history; any key set that fixes (run_id, listing_page)
    works, so a caller that has already partitioned by page key can pass
    page key + run_id and reuse that partitioning.
    """
    ordered = Window.partitionBy(*by).orderBy("fetch_seq", "capture_id")
    whole = Window.partitionBy(*by)
    terminal = (F.col("page_class") == "ok") | (
        (F.col("page_class") == "empty") & (F.col("attempt") >= profile.max_attempts)
    )
    numbered = (
        facts.withColumn("attempt", F.row_number().over(ordered).cast("int"))
        .withColumn("terminal", terminal)
        .withColumn("_first_terminal", F.min(F.when(F.col("terminal"), F.col("attempt"))).over(whole))
    )
    return numbered.filter(
        F.col("_first_terminal").isNull() | (F.col("attempt") <= F.col("_first_terminal"))
    ).drop("_first_terminal")


def attempt_log(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Numbered attempts of each page history, cut at the first terminal one.

    ``facts``: one row per non-probe capture with ``page_class`` and
    ``n_records``.  ``terminal``: the attempt is ``ok``, or ``empty`` at or
    beyond the attempt limit.
    """
    kept = number_attempts(facts, profile)
    return kept.select(
        "run_id", "crawl_date", "prefecture", "city", "listing_page", "attempt", "fetch_seq",
        "capture_id", F.col("n_records").cast("int").alias("n_records"), "page_class", "terminal",
    )


def attempts_after_terminal(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Captures that came after their history's first terminal attempt."""
    log = attempt_log(facts, profile)
    terminal = log.filter("terminal").select(
        *HISTORY,
        F.col("attempt").alias("terminal_attempt"),
        F.col("fetch_seq").alias("_terminal_seq"),
    )
    later = facts.join(terminal, HISTORY).filter(F.col("fetch_seq") > F.col("_terminal_seq"))
    return later.select(
        "capture_id", "run_id", "listing_page", "crawl_date", "prefecture", "city", "fetch_seq",
        "terminal_attempt", "page_class",
    )


def page_outcomes(log: DataFrame) -> DataFrame:
    """One outcome per page history: written, gave_up or pending."""
    last = F.max_by(
        F.struct("attempt", "terminal", "page_class", "n_records"), F.col("attempt")
    )
    g = log.groupBy(*HISTORY).agg(
        F.first("crawl_date").alias("crawl_date"),
        F.first("prefecture").alias("prefecture"),
        F.first("city").alias("city"),
        last.alias("_last"),
    )
    outcome = (
        F.when(F.col("_last.terminal") & (F.col("_last.page_class") == "ok"), "written")
        .when(F.col("_last.terminal"), "gave_up")
        .otherwise("pending")
    )
    return g.select(
        "run_id", "crawl_date", "prefecture", "city", "listing_page",
        outcome.alias("outcome"),
        F.col("_last.attempt").cast("int").alias("last_attempt"),
        F.when(outcome == "written", F.col("_last.n_records")).otherwise(0).cast("int").alias("n_records"),
    )


def latest_captures(log: DataFrame) -> DataFrame:
    """Per page key: the capture the archive keeps (last attempt) and the one
    the published listings keep (last attempt with records)."""
    order = F.struct("run_id", "fetch_seq", "capture_id")
    pick = F.struct("capture_id", "run_id")
    g = log.groupBy(*PAGE_KEY).agg(
        F.max_by(pick, order).alias("_archive"),
        F.max_by(pick, F.when(F.col("n_records") > 0, order)).alias("_published"),
        F.max_by(F.col("n_records"), F.when(F.col("n_records") > 0, order)).alias("published_records"),
    )
    return g.select(
        *PAGE_KEY,
        F.col("_archive.capture_id").alias("archive_capture_id"),
        F.col("_archive.run_id").alias("archive_run_id"),
        F.col("_published.capture_id").alias("published_capture_id"),
        F.col("_published.run_id").alias("published_run_id"),
        F.col("published_records").cast("int").alias("published_records"),
    )


def retry_delay(attempt: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Seconds to wait after attempt number ``attempt``: base * factor^attempt."""
    return F.lit(profile.backoff_base_s) * F.pow(F.lit(profile.backoff_factor), attempt)


def backoff_by_run(log: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Retry delays a run incurs: one after every kept non-terminal attempt."""
    delay = F.when(~F.col("terminal"), retry_delay(F.col("attempt"), profile))
    return log.groupBy("run_id").agg(
        F.count(delay).alias("n_retries"),
        F.coalesce(F.sum(delay), F.lit(0.0)).alias("backoff_s"),
        F.coalesce(F.max(delay), F.lit(0.0)).alias("max_delay_s"),
    )


def pages_out_of_order(fetches: DataFrame) -> DataFrame:
    """Pages that a run fetched after a higher one, from one row per fetch.

    The highest page so far is found within blocks of a run's fetches and
    carried over from block to block, so no task has to sort a whole run.
    """
    run = ["run_id", *LOCATION_KEY]
    fetches = fetches.withColumn("block", F.floor(F.col("fetch_seq") / FETCHES_AT_ONCE))
    earlier = Window.partitionBy(*run).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = fetches.groupBy(*run, "block").agg(F.max("listing_page").alias("top"))
    blocks = blocks.select(*run, "block", F.max("top").over(earlier).alias("carried"))
    within = Window.partitionBy(*run, "block").orderBy("fetch_seq").rangeBetween(Window.unboundedPreceding, -1)
    before = F.greatest("carried", F.max("listing_page").over(within))
    late_seq = F.when(F.col("before") > F.col("listing_page"), F.col("fetch_seq"))
    pages = fetches.join(blocks, run + ["block"]).withColumn("before", before).groupBy(*run, "listing_page").agg(
        F.count("*").alias("n_fetches"), F.count(late_seq).alias("n_out_of_order"),
        F.min(late_seq).alias("first_seq"), F.min_by("before", late_seq).alias("highest_before"),
    )
    return pages.where("n_out_of_order > 0")


def gave_up_pages(log: DataFrame, outcomes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Given-up pages with what their attempts held.

    ``statuses``: capture_id and http_status, one row per capture."""
    gave_up = outcomes.filter(F.col("outcome") == "gave_up").select(
        *HISTORY, "crawl_date", "prefecture", "city", "last_attempt"
    )
    attempts = log.join(gave_up.select(*HISTORY), HISTORY, "left_semi").join(statuses, "capture_id", "left")
    counts = attempts.groupBy(*HISTORY).agg(
        F.count_if(F.col("page_class") == "soft_block").cast("int").alias("n_soft_block"),
        F.count_if(F.col("page_class") == "empty").cast("int").alias("n_empty"),
        F.count_if(F.col("http_status").between(400, 599)).cast("int").alias("n_http_error"),
    )
    return gave_up.join(counts, HISTORY, "left").select(
        "run_id", "listing_page", "crawl_date", "prefecture", "city", "last_attempt",
        "n_soft_block", "n_empty", "n_http_error",
    )
