"""Shared inputs of the jobs: the tables under one root, read once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import attempts as A
from roomflow.operators import pages as P
from roomflow.operators.frontier import plan_frontier, runs
from roomflow.operators.publish import classified_pages
from roomflow.profile import DEFAULT_PROFILE, SiteProfile
from roomflow.session import ensure_conf, scratch_path
from roomflow.sources import captures as C
from roomflow.sources import tables as T


class Inputs:
    """Lazily built DataFrames over the tables under ``root``.

    Each property is built once per instance, so a job that needs the
    attempt log in two places plans it from one definition.
    """

    def __init__(self, spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE):
        ensure_conf(spark)
        self.spark = spark
        self.root = root
        self.profile = profile
        self._memo: dict[str, DataFrame] = {}

    @staticmethod
    def default_profile() -> SiteProfile:
        return DEFAULT_PROFILE

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def raw_captures(self) -> DataFrame:
        """The capture log as stored (copies included)."""
        return self._get("raw_captures", lambda: T.read_captures(self.spark, self.root))

    @property
    def pages(self) -> DataFrame:
        """The capture log for jobs that parse page bodies, spread over the
        cores when its files leave most pages to a few tasks (see ``spread``)."""
        return self._get("pages", lambda: C.spread(self.raw_captures))

    @property
    def locations(self) -> DataFrame:
        return self._get("locations", lambda: T.read_locations(self.spark, self.root))

    @property
    def captures(self) -> DataFrame:
        """One row per capture_id, page bodies included."""
        return self._get("captures", lambda: C.unique_captures(self.pages))

    @property
    def keys(self) -> DataFrame:
        """One row per capture_id, without page bodies."""
        return self._get("keys", lambda: C.capture_keys(self.raw_captures))

    @property
    def facts(self) -> DataFrame:
        """Per non-probe capture: class, records and abort facts."""
        return self._get(
            "facts",
            lambda: P.unique_facts(P.page_facts(self.pages, self.profile), P.FACT_COLUMNS),
        )

    def store_parsed(self) -> DataFrame:
        """Parse every page once and store the result, from which ``facts`` are taken from then on."""
        path = scratch_path(self.spark, "parsed-pages")
        classified_pages(self.pages, self.profile).write.parquet(path)
        parsed = self.spark.read.parquet(path)
        self._memo["facts"] = P.unique_facts(P.parsed_facts(parsed), P.FACT_COLUMNS)
        return parsed

    @property
    def probes(self) -> DataFrame:
        """Per probe capture: its pager count."""
        cols = ["capture_id", "crawl_date", "prefecture", "city", "run_id", "fetch_seq", "page_count"]
        return self._get(
            "probes",
            lambda: P.probe_counts(self.pages, self.profile).select(*cols).dropDuplicates(["capture_id"]),
        )

    @property
    def attempt_log(self) -> DataFrame:
        return self._get("attempt_log", lambda: A.attempt_log(self.facts, self.profile))

    @property
    def outcomes(self) -> DataFrame:
        return self._get("outcomes", lambda: A.page_outcomes(self.attempt_log))

    @property
    def latest(self) -> DataFrame:
        return self._get("latest", lambda: A.latest_captures(self.attempt_log))

    @property
    def dates(self) -> DataFrame:
        return self._get("dates", lambda: self.raw_captures.select("crawl_date").distinct())

    @property
    def frontier(self) -> DataFrame:
        return self._get(
            "frontier", lambda: plan_frontier(self.locations, self.dates, self.probes, self.profile)
        )

    @property
    def runs(self) -> DataFrame:
        return self._get("runs", lambda: runs(self.raw_captures.select("run_id", "crawl_date", "prefecture", "city")))

    @property
    def statuses(self) -> DataFrame:
        return self._get(
            "statuses", lambda: self.raw_captures.select("capture_id", "http_status").dropDuplicates(["capture_id"])
        )
