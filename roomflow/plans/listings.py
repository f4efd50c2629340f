"""Jobs over published listing records: current listings and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import listings as L
from roomflow.plans.inputs import Inputs
from roomflow.plans.publishing import archive_listings, published_listings
from roomflow.schemas import LOCATION_KEY
from roomflow.session import scratch_path
from roomflow.sources import shards as SH
from roomflow.sources import storage as ST
from roomflow.sources import tables as T

CURRENT_COLUMNS = [
    "url_key", "url", "first_seen", "last_seen", "n_records", "n_places", "prefecture", "city",
    "property_name", "location", "monthly_rent", "management_fee", "deposit", "gratuity", "madori",
    "menseki", "apartment_floor", "building_age", "building_type",
]


def shard_records(inp: Inputs) -> DataFrame:
    return SH.published_records(SH.validate_lines(T.read_shard_lines(inp.spark, inp.root), inp.profile))


def all_records(inp: Inputs) -> DataFrame:
    """Earlier shard records together with newly published ones."""
    return L.published_records(shard_records(inp), published_listings(inp))


def _current(inp: Inputs) -> DataFrame:
    return L.current_listings(all_records(inp))


def listings_current(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current row per listing, latest observation winning; the table is
    rewritten whole, so a rerun with the same input leaves it unchanged."""
    current = _current(Inputs(spark, root)).select(*CURRENT_COLUMNS)
    path = out or scratch_path(spark, "listings-current")
    return ST.persist_and_write(current, lambda df: ST.write_table(df, path))


def listing_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The history of every listing, older archive included, as dated versions of its name, rent and fees."""
    inp = Inputs(spark, root)
    fields = ["url_key", "crawl_date", "crawl_ts", *L.VERSIONED_FIELDS]
    records = all_records(inp).select(*fields).unionByName(archive_listings(inp).select(*fields))
    path = out or scratch_path(spark, "listing-versions")
    return ST.persist_and_write(L.versions(records), lambda df: ST.write_table(df, path))


def rental_search_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table that a flat hunter searches."""
    path = out or scratch_path(spark, "rental-search")
    return ST.persist_and_write(L.search_table(_current(Inputs(spark, root))), lambda df: ST.write_table(df, path))


def daily_listing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing per place and crawl date."""
    return L.daily_snapshot(all_records(Inputs(spark, root)))


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    """Listings new, gone and kept per place between consecutive crawl dates."""
    return L.churn(all_records(Inputs(spark, root)))


def rent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of a listing's displayed rent between consecutive seen dates."""
    return L.rent_changes(all_records(Inputs(spark, root)))


def rent_drops(spark: SparkSession, root: str) -> DataFrame:
    """Rent decreases in yen, for price-drop alerts."""
    return L.rent_drops(L.rent_changes(all_records(Inputs(spark, root))))


def unit_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """How long each listing stayed on offer."""
    return L.lifetimes(all_records(Inputs(spark, root)))


def cross_place_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings shown under more than one place."""
    return L.cross_place(all_records(Inputs(spark, root)))


def distinct_listings_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listings per place and crawl date, within 5 %: theta
    sketches of 16,384 entries count smaller groups exactly, larger ones with
    a standard error under 1 %."""
    return all_records(Inputs(spark, root)).groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.theta_sketch_estimate(F.theta_sketch_agg("url_key", 14)).alias("approx_listings"),
    )


def listing_numeric_fields(spark: SparkSession, root: str) -> DataFrame:
    """Numbers from the display texts of each current listing."""
    return L.numeric_fields(_current(Inputs(spark, root)))


def station_access(spark: SparkSession, root: str) -> DataFrame:
    """Station entries of current listings split into line, station and minutes."""
    return L.station_access(_current(Inputs(spark, root)))


def station_rent_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rent and walking distance of current listings per line and station."""
    current = _current(Inputs(spark, root))
    return L.station_rent_summary(L.station_access(current), L.numeric_fields(current))


def rent_stats_by_place_madori(spark: SparkSession, root: str) -> DataFrame:
    """Rent level per place and floor plan."""
    current = _current(Inputs(spark, root))
    return L.rent_stats(current, L.numeric_fields(current))


def rent_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of rent per place."""
    current = _current(Inputs(spark, root))
    return L.rent_quantiles(current, L.numeric_fields(current))


def building_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Current listings grouped into buildings by displayed name and address."""
    return L.building_inventory(_current(Inputs(spark, root)))


def building_entities(spark: SparkSession, root: str) -> DataFrame:
    """Buildings under changing names or addresses resolved into entities."""
    return L.building_entities(all_records(Inputs(spark, root)))


def rent_model(spark: SparkSession, root: str) -> DataFrame:
    """Per place, a least-squares line of rent on floor area."""
    current = _current(Inputs(spark, root))
    return L.rent_model(current, L.numeric_fields(current))


def top_rent_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Per place, the ten current listings with the highest rent per m2."""
    current = _current(Inputs(spark, root))
    return L.top_rent_per_area(current, L.numeric_fields(current))


# --- over the newly published records only ------------------------------------


def cross_page_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Listings published on several result pages of one place and date."""
    rec = published_listings(Inputs(spark, root))
    g = rec.groupBy(*LOCATION_KEY, "url_key").agg(
        F.array_sort(F.collect_set("listing_page")).alias("pages"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return g.filter(F.size("pages") >= 2).select(*LOCATION_KEY, "url_key", "pages", "n_records")


def crawl_ts_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Published captures whose record time falls on another date than the crawl."""
    inp = Inputs(spark, root)
    rec = published_listings(inp)
    g = rec.groupBy("capture_id", "crawl_date").agg(
        F.first("crawl_ts").alias("crawl_ts"), F.count(F.lit(1)).cast("int").alias("n_records")
    )
    g = g.withColumn("crawl_ts_date", F.try_to_date(F.substring("crawl_ts", 1, 10), "yyyy-MM-dd"))
    g = g.filter(F.col("crawl_ts_date") != F.col("crawl_date"))
    runs = inp.keys.select("capture_id", "run_id")
    return g.join(runs, "capture_id").select("capture_id", "run_id", "crawl_date", "crawl_ts_date", "n_records")


BLANK_FIELDS = [
    "property_name", "location", "monthly_rent", "management_fee", "deposit", "gratuity",
    "apartment_floor", "madori", "menseki", "building_age", "building_type",
]


def blank_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each listing field is empty or a bare dash, per place."""
    rec = published_listings(Inputs(spark, root))
    cells = [
        F.struct(F.lit(f).alias("field"), (F.col(f) == "").alias("empty"), (F.col(f) == "-").alias("dash"))
        for f in BLANK_FIELDS
    ]
    cells.append(F.struct(F.lit("stations").alias("field"), (F.size("stations") == 0).alias("empty"), F.lit(False).alias("dash")))
    e = rec.select("prefecture", "city", F.explode(F.array(*cells)).alias("c"))
    return e.groupBy("prefecture", "city", F.col("c.field").alias("field")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("c.empty").alias("n_empty"),
        F.count_if("c.dash").alias("n_dash"),
    )


def place_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily crawl figures per place."""
    inp = Inputs(spark, root)
    base = inp.keys.groupBy(*LOCATION_KEY).agg(
        F.countDistinct("run_id").cast("int").alias("n_runs"),
        F.count_if("is_probe").alias("n_probes"),
    )
    att = inp.attempt_log.groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("page_class") == "soft_block").alias("n_soft_blocks"),
    )
    pages = inp.latest.filter(F.col("published_capture_id").isNotNull()).groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("pages_written")
    )
    rec = published_listings(inp).groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("records_published"),
        F.countDistinct("url_key").alias("distinct_url_keys"),
    )
    j = base.join(att, LOCATION_KEY, "left").join(pages, LOCATION_KEY, "left").join(rec, LOCATION_KEY, "left")
    return j.select(
        *LOCATION_KEY, "n_runs", "n_probes", _zero("n_attempts"), _zero("n_soft_blocks"), _zero("pages_written"),
        _zero("records_published"), _zero("distinct_url_keys"),
    )


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
