"""Jobs that audit the capture log: attempts, outcomes, runs and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.operators import attempts as A
from roomflow.operators.joins import BROADCAST_ROW_LIMIT
from roomflow.plans.inputs import Inputs
from roomflow.schemas import LOCATION_KEY
from roomflow.session import scratch_path
from roomflow.sources import captures as C
from roomflow.sources import storage as ST
from roomflow.sources import tables as T


def attempt_log(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, classified attempts of each page, cut at the first terminal one."""
    return Inputs(spark, root).attempt_log


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per page and run: written, gave_up or pending."""
    return Inputs(spark, root).outcomes


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    """Per page and date, the capture the archive keeps and the one published."""
    return Inputs(spark, root).latest.drop("published_records")


def attempts_after_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Attempts captured after their page's first terminal attempt."""
    inp = Inputs(spark, root)
    return A.attempts_after_terminal(inp.facts, inp.profile)


def gave_up_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages given up after the attempt limit, with their histories' content."""
    inp = Inputs(spark, root)
    return A.gave_up_pages(inp.attempt_log, inp.outcomes, inp.statuses)


def backoff_time_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Total retry backoff per run under the crawl's retry rule."""
    inp = Inputs(spark, root)
    return A.backoff_by_run(inp.attempt_log, inp.profile)


def block_rate_by_place_day(spark: SparkSession, root: str) -> DataFrame:
    """Shares of blocked, empty and successful attempts per place and date."""
    log = Inputs(spark, root).attempt_log
    g = log.groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("page_class") == "soft_block").alias("n_soft_block"),
        F.count_if(F.col("page_class") == "empty").alias("n_empty"),
        F.count_if(F.col("page_class") == "ok").alias("n_ok"),
    )
    return g.withColumn("block_rate", F.col("n_soft_block") / F.col("n_attempts"))


# Expected result of http_status_summary in plain SQL over the capture table.
HTTP_STATUS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT capture_id, crawl_date, prefecture, city, http_status, is_probe FROM captures)
SELECT crawl_date, prefecture, city, http_status,
       COUNT(*) AS n_captures, COUNT(*) FILTER (WHERE is_probe) AS n_probes
FROM c GROUP BY crawl_date, prefecture, city, http_status
"""


def http_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses by status code per place and date, probes counted apart."""
    keys = Inputs(spark, root).keys
    return keys.groupBy(*LOCATION_KEY, "http_status").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if(F.col("is_probe")).alias("n_probes"),
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: time span, fetch counts, pages and records written, throughput."""
    inp = Inputs(spark, root)
    base = inp.keys.groupBy("run_id").agg(
        F.first("crawl_date").alias("crawl_date"),
        F.first("prefecture").alias("prefecture"),
        F.first("city").alias("city"),
        F.min("fetch_ts").alias("first_fetch_ts"),
        F.max("fetch_ts").alias("last_fetch_ts"),
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if(F.col("is_probe")).alias("n_probes"),
    )
    n_attempts = inp.attempt_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_attempts"))
    written = inp.outcomes.filter(F.col("outcome") == "written").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_written"), F.sum("n_records").alias("records_written")
    )
    j = base.join(n_attempts, "run_id", "left").join(written, "run_id", "left")
    duration = F.unix_micros("last_fetch_ts") - F.unix_micros("first_fetch_ts")
    duration_s = (duration / F.lit(1_000_000.0))
    pages = F.coalesce(F.col("pages_written"), F.lit(0)).cast("long")
    records = F.coalesce(F.col("records_written"), F.lit(0)).cast("long")
    return j.select(
        "run_id", "crawl_date", "prefecture", "city", "first_fetch_ts", "last_fetch_ts",
        duration_s.alias("duration_s"), "n_captures", "n_probes",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"),
        pages.alias("pages_written"), records.alias("records_written"),
        F.when(duration_s != 0, pages / duration_s).alias("pages_per_s"),
        F.when(duration_s != 0, records / duration_s).alias("records_per_s"),
    )


# Expected result of fetch_pacing_check in plain SQL over the capture table.
FETCH_PACING_CHECK_SQL = """
WITH c AS (SELECT DISTINCT capture_id, run_id, fetch_seq, fetch_ts FROM captures),
g AS (
  SELECT run_id,
         (epoch_us(fetch_ts) - epoch_us(LAG(fetch_ts) OVER (PARTITION BY run_id ORDER BY fetch_seq, capture_id))) / 1e6 AS gap
  FROM c)
SELECT run_id, COUNT(*) AS n_fetches, COUNT(gap) AS n_gaps, MIN(gap) AS min_gap_s, AVG(gap) AS avg_gap_s,
       MAX(gap) AS max_gap_s, COUNT(*) FILTER (WHERE gap < 1) AS n_too_fast
FROM g GROUP BY run_id
"""


def fetch_pacing_check(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive fetches of each run, and those under the pause."""
    inp = Inputs(spark, root)
    w = Window.partitionBy("run_id").orderBy("fetch_seq", "capture_id")
    gap = (F.unix_micros("fetch_ts") - F.lag(F.unix_micros("fetch_ts")).over(w)) / F.lit(1_000_000.0)
    gaps = inp.keys.select("run_id", gap.alias("gap"))
    return gaps.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count("gap").alias("n_gaps"),
        F.min("gap").alias("min_gap_s"),
        F.avg("gap").alias("avg_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.count_if(F.col("gap") < inp.profile.min_request_gap_s).alias("n_too_fast"),
    )


def records_per_page_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Records per successful page per place: quartiles, mean and maximum."""
    ok = Inputs(spark, root).attempt_log.filter(F.col("page_class") == "ok")
    q = F.percentile_approx("n_records", [0.25, 0.5, 0.75], 10000)
    g = ok.groupBy("prefecture", "city").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.avg("n_records").alias("mean_records"),
        F.max("n_records").cast("int").alias("max_records"),
        q.alias("_q"),
    )
    return g.select(
        "prefecture", "city", "n_pages", "mean_records", "max_records",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )


def _copies(raw: DataFrame) -> DataFrame:
    """capture_id and n_copies, only for fetches logged more than once."""
    return C.copy_counts(raw).filter(F.col("n_copies") > 1)


def _with_copies(df: DataFrame, raw: DataFrame) -> DataFrame:
    extra = _copies(raw)
    if extra.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        extra = F.broadcast(extra)
    return df.join(extra, "capture_id", "left").withColumn(
        "n_copies", F.coalesce(F.col("n_copies"), F.lit(1)).cast("int")
    )


# Expected result of capture_log_dedup in plain SQL over the capture table.
CAPTURE_LOG_DEDUP_SQL = """
WITH n AS (SELECT capture_id, COUNT(*) AS n_copies FROM captures GROUP BY capture_id)
SELECT c.*, CAST(n.n_copies AS INTEGER) AS n_copies
FROM (SELECT DISTINCT * FROM captures) c JOIN n USING (capture_id)
"""


def capture_log_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The capture log collapsed to one row per logged fetch, with copy
    counts, written as the clean capture table partitioned by crawl date."""
    inp = Inputs(spark, root)
    unique = inp.captures.select(*C.CAPTURE_COLUMNS)
    clean = _with_copies(unique, inp.raw_captures).select(*C.CAPTURE_COLUMNS, "n_copies")
    return ST.persist_and_write(
        clean, lambda df: ST.write_table(df, out or scratch_path(spark, "captures-clean"), ["crawl_date"])
    )


# Expected result of capture_quality_flags in plain SQL over the capture table.
CAPTURE_QUALITY_FLAGS_SQL = """
WITH n AS (SELECT capture_id, COUNT(*) AS n_copies FROM captures GROUP BY capture_id),
c AS (SELECT DISTINCT * FROM captures)
SELECT c.capture_id, CAST(n.n_copies AS INTEGER) AS n_copies,
       (html IS NULL OR html = '') AS html_missing,
       (http_status IS NULL) AS status_missing,
       (html IS NOT NULL AND html <> '' AND strpos(lower(html), '</html>') = 0) AS no_closing_html,
       (CAST(timezone('UTC', fetch_ts) AS DATE) <> crawl_date) AS next_day_fetch,
       ((epoch_us(ingest_ts) - epoch_us(fetch_ts)) > 3600000000) AS late
FROM c JOIN n USING (capture_id)
"""


def capture_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Checks of every logged fetch: copies, missing parts, cut-off, timing."""
    inp = Inputs(spark, root)
    html = F.col("html")
    missing = html.isNull() | (html == "")
    flags = inp.raw_captures.select(
        "capture_id",
        missing.alias("html_missing"),
        F.col("http_status").isNull().alias("status_missing"),
        (~missing & ~F.lower(html).contains("</html>")).alias("no_closing_html"),
        (F.to_date("fetch_ts") != F.col("crawl_date")).alias("next_day_fetch"),
        ((F.unix_micros("ingest_ts") - F.unix_micros("fetch_ts")) > 3_600_000_000).alias("late"),
    )
    counts = C.copy_counts(inp.raw_captures)
    return flags.dropDuplicates(["capture_id"]).join(counts, "capture_id").select(
        "capture_id", "n_copies", "html_missing", "status_missing", "no_closing_html", "next_day_fetch", "late"
    )


def late_capture_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Output partitions touched by captures that landed over an hour late."""
    inp = Inputs(spark, root)
    lateness = (F.unix_micros("ingest_ts") - F.unix_micros("fetch_ts")) / F.lit(1_000_000.0)
    late = inp.keys.withColumn("lateness_s", lateness).filter(F.col("lateness_s") > 3600)
    published = inp.latest.select(F.col("published_capture_id").alias("capture_id")).filter(
        F.col("capture_id").isNotNull()
    ).withColumn("_pub", F.lit(True))
    j = late.join(published, "capture_id", "left")
    return j.groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max("lateness_s").alias("max_lateness_s"),
        F.count_if(F.coalesce(F.col("_pub"), F.lit(False))).alias("n_late_published"),
    )


# Expected result of validate_locations in plain SQL over the seed list and captures.
VALIDATE_LOCATIONS_SQL = """
WITH p AS (SELECT prefecture, city, COUNT(*) AS n_rows FROM locations GROUP BY prefecture, city),
d AS (SELECT prefecture, city, COUNT(DISTINCT crawl_date) AS n FROM captures GROUP BY prefecture, city)
SELECT p.prefecture, p.city, CAST(n_rows AS INTEGER) AS n_rows,
       (p.prefecture <> '' AND p.city <> '' AND p.prefecture = lower(trim(p.prefecture))
        AND p.city = lower(trim(p.city))) AS tidy,
       CAST(COALESCE(d.n, 0) AS INTEGER) AS n_capture_days,
       'prefecture=' || p.prefecture || '/city=' || p.city AS partition_prefix
FROM p LEFT JOIN d ON p.prefecture = d.prefecture AND p.city = d.city
"""


def validate_locations(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the hand-kept seed list: duplicates, untidy strings, no captures."""
    inp = Inputs(spark, root)
    pairs = inp.locations.groupBy("prefecture", "city").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
    days = inp.raw_captures.groupBy("prefecture", "city").agg(
        F.countDistinct("crawl_date").cast("int").alias("n_capture_days")
    )

    def tidy(c):
        stripped = F.regexp_replace(F.col(c), r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")
        return (F.col(c) != "") & (F.col(c) == F.lower(stripped))

    j = pairs.join(days, ["prefecture", "city"], "left")
    return j.select(
        "prefecture", "city", "n_rows",
        (tidy("prefecture") & tidy("city")).alias("tidy"),
        F.coalesce(F.col("n_capture_days"), F.lit(0)).cast("int").alias("n_capture_days"),
        F.concat(F.lit("prefecture="), "prefecture", F.lit("/city="), "city").alias("partition_prefix"),
    )


def run_page_order(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched out of their planned order, in the capture log and its next file."""
    both = Inputs(spark, root).raw_captures.unionByName(T.read_captures(spark, root, "captures_next"))
    return A.pages_out_of_order(C.capture_keys(both).where(~F.col("is_probe")))
