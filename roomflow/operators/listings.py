"""Analyses over published listing records.

Published records are the rows of earlier shards together with the rows the
live crawl publishes; ``src`` tells them apart (0 for shard lines, 1 for
captures) and the tie-break columns keep every ordering total, so each
analysis gives the same result on every run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions import numeric as N
from roomflow.schemas import RECORD_COLUMNS
from roomflow.operators.components import connected_components
from roomflow.operators.joins import broadcast_if_small
from roomflow.session import scratch_path

PLACE = ["prefecture", "city"]
CURRENT_FIELDS = [
    "prefecture", "city", "property_name", "location", "monthly_rent", "management_fee", "deposit",
    "gratuity", "madori", "menseki", "apartment_floor", "building_age", "building_type",
]


def published_records(from_shards: DataFrame, from_captures: DataFrame) -> DataFrame:
    """Union of shard records and capture records with a total order key."""
    common = ["crawl_date", "prefecture", "city", *RECORD_COLUMNS]
    shards = from_shards.select(
        *common, F.lit(0).alias("src"), F.col("line_no").cast("int").alias("line_no"),
        F.lit(None).cast("int").alias("building_pos"), F.lit(None).cast("int").alias("unit_pos"),
        F.lit(None).cast("long").alias("capture_id"),
    )
    caps = from_captures.select(
        *common, F.lit(1).alias("src"), F.lit(None).cast("int").alias("line_no"),
        "building_pos", "unit_pos", "capture_id",
    )
    return shards.unionByName(caps)


def record_time(crawl_ts) -> F.Column:
    return F.try_to_timestamp(crawl_ts, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX'Z'"))


def current_listings(records: DataFrame) -> DataFrame:
    """One row per url_key; fields from its latest record."""
    order = F.struct(
        "crawl_date", record_time(F.col("crawl_ts")).alias("t"), "src", "prefecture", "city",
        "listing_page", "line_no", "building_pos", "unit_pos",
    )
    latest = F.max_by(F.struct("url", "stations", *CURRENT_FIELDS), order)
    g = records.groupBy("url_key").agg(
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("prefecture", "city").cast("int").alias("n_places"),
        latest.alias("_l"),
    )
    return g.select(
        "url_key", "_l.url", "first_seen", "last_seen", "n_records", "n_places",
        *[F.col(f"_l.{c}").alias(c) for c in CURRENT_FIELDS],
        F.col("_l.stations").alias("stations"),
    )


def daily_snapshot(records: DataFrame) -> DataFrame:
    return records.groupBy("crawl_date", *PLACE, "url_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("listing_page").cast("int").alias("n_pages"),
        F.min("listing_page").cast("int").alias("min_listing_page"),
        F.countDistinct("monthly_rent").cast("int").alias("n_rents"),
    )


VERSIONED_FIELDS = ["property_name", "monthly_rent", "management_fee", "deposit", "gratuity"]


def versions(records: DataFrame) -> DataFrame:
    """Dated versions of every listing: stretches of seen dates with the same name, rent and fees.

    Of a date's records the latest counts, of equally late ones that with the greatest fields.
    """
    state = F.struct(record_time(F.col("crawl_ts")).alias("t"), *VERSIONED_FIELDS)
    days = records.groupBy("url_key", "crawl_date").agg(F.max(state).alias("s")).withColumn("s", F.col("s").dropFields("t"))
    by_date = Window.partitionBy("url_key").orderBy("crawl_date")
    begins = F.lag("crawl_date").over(by_date).isNull() | ~F.lag("s").over(by_date).eqNullSafe(F.col("s"))
    days = days.withColumn("begins", begins.cast("int")).withColumn("version", F.sum("begins").over(by_date).cast("int"))
    found = days.groupBy("url_key", "version").agg(
        F.min("crawl_date").alias("valid_from"), F.max("crawl_date").alias("last_seen"),
        F.count("*").cast("int").alias("n_days"), F.first("s").alias("s"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("url_key").orderBy("version"))
    return found.select("url_key", "version", "valid_from", valid_to.alias("valid_to"), "last_seen", "n_days", "s.*")


def churn(records: DataFrame) -> DataFrame:
    """Per place and date (but its first): listings new, gone and kept."""
    seen = records.select(*PLACE, "crawl_date", "url_key").distinct()
    dates = seen.select(*PLACE, "crawl_date").distinct()
    w = Window.partitionBy(*PLACE).orderBy("crawl_date")
    dates = dates.withColumn("prev_crawl_date", F.lag("crawl_date").over(w))
    counts = seen.groupBy(*PLACE, "crawl_date").agg(F.count(F.lit(1)).alias("n_listings"))
    cur = seen.join(dates, PLACE + ["crawl_date"]).filter(F.col("prev_crawl_date").isNotNull())
    prev = seen.select(*PLACE, F.col("crawl_date").alias("prev_crawl_date"), "url_key")
    kept = cur.join(prev, PLACE + ["prev_crawl_date", "url_key"]).groupBy(*PLACE, "crawl_date").agg(
        F.count(F.lit(1)).alias("n_kept")
    )
    prev_counts = counts.select(*PLACE, F.col("crawl_date").alias("prev_crawl_date"),
                                F.col("n_listings").alias("_prev_n"))
    out = (
        dates.filter(F.col("prev_crawl_date").isNotNull())
        .join(counts, PLACE + ["crawl_date"])
        .join(prev_counts, PLACE + ["prev_crawl_date"])
        .join(kept, PLACE + ["crawl_date"], "left")
    )
    k = F.coalesce(F.col("n_kept"), F.lit(0)).cast("long")
    return out.select(
        *PLACE, "crawl_date", "prev_crawl_date", "n_listings",
        (F.col("n_listings") - k).alias("n_new"), (F.col("_prev_n") - k).alias("n_gone"), k.alias("n_kept"),
    )


def rent_changes(records: DataFrame) -> DataFrame:
    """Changes of displayed rent between consecutive agreeing days."""
    days = records.groupBy("url_key", "crawl_date").agg(
        F.min("monthly_rent").alias("_lo"), F.max("monthly_rent").alias("_hi")
    ).filter(F.col("_lo") == F.col("_hi"))
    w = Window.partitionBy("url_key").orderBy("crawl_date")
    d = days.select(
        "url_key", "crawl_date", F.col("_lo").alias("monthly_rent"),
        F.lag("crawl_date").over(w).alias("prev_crawl_date"),
        F.lag("_lo").over(w).alias("prev_rent"),
    )
    return d.filter(F.col("prev_crawl_date").isNotNull() & (F.col("prev_rent") != F.col("monthly_rent"))).select(
        "url_key", "crawl_date", "prev_crawl_date", "prev_rent", "monthly_rent"
    )


def rent_drops(changes: DataFrame) -> DataFrame:
    prev = N.money_yen(F.col("prev_rent"))
    cur = N.money_yen(F.col("monthly_rent"))
    d = changes.select("url_key", "crawl_date", "prev_crawl_date", prev.alias("prev_rent_yen"), cur.alias("rent_yen"))
    d = d.filter(F.col("prev_rent_yen").isNotNull() & F.col("rent_yen").isNotNull()
                 & (F.col("rent_yen") < F.col("prev_rent_yen")))
    drop = F.col("prev_rent_yen") - F.col("rent_yen")
    return d.select(
        "url_key", "crawl_date", "prev_crawl_date", "prev_rent_yen", "rent_yen",
        drop.alias("drop_yen"), (drop / F.col("prev_rent_yen")).alias("drop_ratio"),
    )


def lifetimes(records: DataFrame) -> DataFrame:
    days = records.select("url_key", "crawl_date").distinct()
    w = Window.partitionBy("url_key").orderBy("crawl_date")
    gaps = days.withColumn("_gap", F.datediff("crawl_date", F.lag("crawl_date").over(w)))
    g = gaps.groupBy("url_key").agg(
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )
    return g.select(
        "url_key", "first_seen", "last_seen", "n_days",
        (F.datediff("last_seen", "first_seen") + 1).cast("int").alias("span_days"), "max_gap_days",
    )


def cross_place(records: DataFrame) -> DataFrame:
    places = records.select("url_key", "crawl_date", F.concat_ws("/", "prefecture", "city").alias("place")).distinct()
    per_key = places.groupBy("url_key").agg(F.array_sort(F.collect_set("place")).alias("places"))
    per_key = per_key.withColumn("n_places", F.size("places").cast("int")).filter(F.col("n_places") >= 2)
    shared = places.groupBy("url_key", "crawl_date").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= 2
    ).groupBy("url_key").agg(F.count(F.lit(1)).cast("int").alias("n_dates_shared"))
    j = per_key.join(shared, "url_key", "left")
    return j.select(
        "url_key", "n_places", "places", F.coalesce(F.col("n_dates_shared"), F.lit(0)).cast("int").alias("n_dates_shared")
    )


def numeric_columns() -> list[F.Column]:
    """Numbers in the display texts of a listing."""
    return [
        N.money_yen(F.col("monthly_rent")).alias("rent_yen"),
        N.money_yen(F.col("management_fee")).alias("management_fee_yen"),
        N.money_yen(F.col("deposit")).alias("deposit_yen"),
        N.money_yen(F.col("gratuity")).alias("gratuity_yen"),
        N.area_m2(F.col("menseki")).alias("area_m2"),
        N.floor_no(F.col("apartment_floor")).alias("floor_no"),
        N.age_years(F.col("building_age")).alias("age_years"),
        N.building_floors(F.col("building_type")).alias("building_floors"),
    ]


def numeric_fields(current: DataFrame) -> DataFrame:
    return current.select("url_key", *numeric_columns())


def medians(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` in each group, nulls left out: ``by`` and ``median``.

    A sketch of each group first gives two values around its middle, off by a
    hundredth of the group's rows at most.  Rows below are only counted, so no task has to hold
    a whole group.
    """
    rows = rows.select(*by, value).where(F.col(value).isNotNull())
    around = F.percentile_approx(value, [0.48, 0.52], 10_000)
    groups = rows.groupBy(*by).agg(F.count("*").alias("n"), around.alias("around"))
    near = rows.join(broadcast_if_small(groups), by)
    place = F.when(F.col(value) >= F.col("around")[0], F.col(value))  # null: somewhere below
    counts = near.where(F.col(value) <= F.col("around")[1]).groupBy(*by, "n", place.alias("v")).agg(F.count("*").alias("c"))
    upto = F.sum("c").over(Window.partitionBy(*by).orderBy(F.col("v").asc_nulls_first()))
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("v")))
    middle = (at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2
    return counts.withColumn("upto", upto).groupBy(*by).agg(middle.alias("median"))


def search_table(current: DataFrame) -> DataFrame:
    """Every current listing with its full cost, walk to a station, freshness and price against similar ones."""
    minutes = lambda s: F.struct(*[N.station_parts(s)[c].alias(c) for c in ("bus_min", "walk_min")])
    direct = F.filter(F.transform("stations", minutes), lambda s: s["bus_min"].isNull())
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    flats = current.select(
        "url_key", "url", *PLACE, "property_name", "madori", "last_seen", *numeric_columns(),
        F.array_min(F.transform(direct, lambda s: s["walk_min"])).alias("walk_min"),
    )
    flats = (
        flats.withColumn("monthly_cost_yen", F.col("rent_yen") + F.col("management_fee_yen"))
        .withColumn("upfront_yen", F.col("deposit_yen") + F.col("gratuity_yen"))
        .withColumn("cost_per_m2", ratio("monthly_cost_yen", "area_m2"))
        .persist(StorageLevel.DISK_ONLY)
    )
    peers = medians(flats, PLACE + ["madori"], "cost_per_m2").withColumnRenamed("median", "peer_median")
    latest = flats.groupBy(*PLACE).agg(F.max("last_seen").alias("latest"))
    joined = flats.join(broadcast_if_small(latest), PLACE).join(broadcast_if_small(peers), PLACE + ["madori"], "left")
    return joined.select(
        "url_key", "url", *PLACE, "property_name", "madori", "area_m2", "floor_no", "age_years", "rent_yen",
        "monthly_cost_yen", "upfront_yen", "walk_min", "last_seen", F.datediff("latest", "last_seen").alias("days_unseen"),
        "cost_per_m2", "peer_median", ratio("cost_per_m2", "peer_median").alias("vs_peers"),
    )


def station_access(current: DataFrame) -> DataFrame:
    e = current.select("url_key", F.posexplode_outer("stations").alias("station_pos", "raw")).filter(
        F.col("station_pos").isNotNull()
    )
    parts = N.station_parts(F.col("raw"))
    return e.select(
        "url_key", F.col("station_pos").cast("int"), parts["line"].alias("line"),
        parts["station"].alias("station"), parts["bus_min"].alias("bus_min"),
        parts["walk_min"].alias("walk_min"), "raw",
    )


def station_rent_summary(stations: DataFrame, numeric: DataFrame) -> DataFrame:
    s = stations.filter(F.col("station").isNotNull())
    per_listing = s.groupBy("line", "station", "url_key").agg(F.min("walk_min").alias("walk_min"))
    j = per_listing.join(numeric.select("url_key", "rent_yen"), "url_key", "left")
    return j.groupBy("line", "station").agg(
        F.countDistinct("url_key").alias("n_listings"),
        F.avg("rent_yen").alias("avg_rent_yen"),
        F.min("walk_min").cast("int").alias("min_walk_min"),
    )


def rent_stats(current: DataFrame, numeric: DataFrame) -> DataFrame:
    j = current.select("url_key", *PLACE, "madori").join(numeric, "url_key")
    return j.groupBy(*PLACE, "madori").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count("rent_yen").alias("n_priced"),
        F.min("rent_yen").alias("min_rent_yen"),
        F.max("rent_yen").alias("max_rent_yen"),
        F.avg("rent_yen").alias("avg_rent_yen"),
        F.avg("area_m2").alias("avg_area_m2"),
    )


def rent_quantiles(current: DataFrame, numeric: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rent per place.

    ``percentile_approx`` with accuracy A keeps the rank error within n/A,
    far inside the 1% bound, in a fixed-size sketch per group."""
    j = current.select("url_key", *PLACE).join(numeric.select("url_key", "rent_yen"), "url_key").filter(
        F.col("rent_yen").isNotNull()
    )
    g = j.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rent_yen", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(*PLACE, "n", F.col("_q")[0].cast("long").alias("rent_p50"), F.col("_q")[1].cast("long").alias("rent_p90"))


def building_inventory(current: DataFrame) -> DataFrame:
    return current.groupBy(*PLACE, "property_name", "location").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.array_sort(F.collect_set("madori")).alias("madori_types"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def rent_model(current: DataFrame, numeric: DataFrame) -> DataFrame:
    """Ordinary least squares of rent on floor area per place."""
    j = current.select("url_key", *PLACE).join(numeric.select("url_key", "rent_yen", "area_m2"), "url_key").filter(
        F.col("rent_yen").isNotNull() & F.col("area_m2").isNotNull()
    ).withColumn("y", F.col("rent_yen").cast("double"))
    g = j.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("area_m2").alias("mx"),
        F.covar_pop("area_m2", "y").alias("cxy"),
        F.var_pop("area_m2").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    # Residual variance over total variance, both population moments.
    r2 = F.when(F.col("vy") > 0, 1 - (F.col("vy") - slope * F.col("cxy")) / F.col("vy"))
    return g.select(
        *PLACE, "n",
        F.when(fit, F.col("my") - slope * F.col("mx")).otherwise(F.col("my")).alias("intercept"),
        F.when(fit, slope).alias("slope"),
        F.when(fit, r2).alias("r2"),
    )


def top_rent_per_area(current: DataFrame, numeric: DataFrame, k: int = 10, fan_out: int = 16) -> DataFrame:
    """Per place, the k listings with the highest rent per square metre.

    Ranked in two rounds so that a very large place is never sorted by one
    task: first within (place, hash bucket of url_key), keeping k per bucket,
    then over at most k * fan_out rows per place."""
    j = current.select("url_key", *PLACE).join(numeric.select("url_key", "rent_yen", "area_m2"), "url_key").filter(
        F.col("rent_yen").isNotNull() & (F.col("area_m2") > 0)
    ).withColumn("yen_per_m2", F.col("rent_yen") / F.col("area_m2"))
    order = [F.col("yen_per_m2").desc(), F.col("url_key").asc()]
    bucket = F.pmod(F.xxhash64("url_key"), F.lit(fan_out))
    first = j.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*PLACE, "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy(*PLACE).orderBy(*order))).filter(
        F.col("rank") <= k
    )
    return final.select(*PLACE, F.col("rank").cast("int"), "url_key", "yen_per_m2", "rent_yen", "area_m2")


def building_entities(records: DataFrame) -> DataFrame:
    """Buildings, as (property_name, location) pairs, that share listings with
    each other, also through others in between; labelled by the smallest
    url_key among them.

    Each pair links its smallest url_key with its others, so no two pairs are
    ever joined with each other.
    """
    node = ["property_name", "location"]
    edges = records.select(*node, "url_key").distinct()
    path = scratch_path(records.sparkSession, "building-links")
    edges.write.parquet(path)
    edges = records.sparkSession.read.schema(edges.schema).parquet(path)
    first = edges.groupBy(*node).agg(F.min("url_key").alias("first_key"))
    same = [edges[c].eqNullSafe(first[c]) for c in node]
    groups = connected_components(edges.join(first, same).select(F.col("first_key").alias("a"), F.col("url_key").alias("b")))
    labelled = (
        edges.join(groups.withColumnRenamed("node", "url_key"), "url_key", "left")
        .select(*node, "url_key", F.coalesce("component", "url_key").alias("entity_key"))
    )
    sizes = labelled.groupBy("entity_key").agg(
        F.countDistinct(F.struct(*node)).cast("int").alias("n_nodes"),
        F.countDistinct("url_key").alias("n_listings"),
    )
    return labelled.select(*node, "entity_key").distinct().join(sizes, "entity_key").select(*node, "entity_key", "n_nodes", "n_listings")
