"""Listing extraction: captured result pages to flat listing records.

A page is read in document order as building headers, each followed by its
unit rows.  A unit row is ``ok``, ``skip`` (a missing price span, href or
cell: the row is dropped and the walk goes on) or ``abort`` (a missing link).
A building header aborts when its name, address, station list or meta block
is missing, or the meta block has fewer than two entries.  The first abort
ends the page: rows before it are kept, nothing after it is read.

Everything is computed within the page's row -- buildings and units are
nested arrays and the abort point is found on a flattened walk of the page --
so the job is one narrow stage: no shuffle, no Python.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.functions import markup as M
from roomflow.functions import regular as R
from roomflow.profile import DEFAULT_PROFILE, SiteProfile

_SPANS = (
    ("monthly_rent", "rent_class"),
    ("management_fee", "fee_class"),
    ("deposit", "deposit_class"),
    ("gratuity", "gratuity_class"),
    ("madori", "madori_class"),
    ("menseki", "menseki_class"),
)
_HEADER = ("property_name", "location", "stations", "building_age", "building_type", "abort_reason")


# --- page level ---------------------------------------------------------------


def page_title(html: Column) -> Column:
    """Text of the first title element, or null."""
    general = M.text(M.first_element(M.clean_title(html), "title"))
    return M.once(F.regexp_extract(html, R.PLAIN_TITLE, 1), lambda t: F.when(t != "", M.strip_unicode(t)).otherwise(general))


def soft_block(title: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """True exactly when the title is one of the site's block titles."""
    return F.coalesce(title.isin(*profile.soft_block_titles), F.lit(False))


def pager_count(clean: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Page count from the last item of the first pager; 1 when unreadable."""
    pager = M.first_element(clean, "ol", profile.pager_class)
    last_li = F.try_element_at(M.elements(pager, "li"), F.lit(-1))
    txt = M.ascii_digits(M.text(last_li))
    value = F.when(txt.rlike(r"^[+-]?[0-9]+$"), txt.try_cast("int"))
    return F.coalesce(value, F.lit(1))


def readable() -> Column:
    """Non-probe capture with a body."""
    return (~F.col("is_probe")) & F.col("html").isNotNull() & (F.col("html") != "")


# --- buildings and units --------------------------------------------------------


def _buildings_markup(html: Column, p: SiteProfile) -> Column:
    general = lambda page: R.irregular(M.elements(M.with_ends(page), "div", p.building_class))
    return M.once(M.without_noise(html), lambda page: R.blocks(page, "div", p.building_class, general))


def _units_markup(b: Column, p: SiteProfile) -> Column:
    general = lambda x: R.irregular(M.elements(x, "tr", p.unit_class))
    return R.rows(b, "tr", p.unit_class, general)


def _header_parts(b: Column, p: SiteProfile) -> Column:
    """Name, address, the first two entries of the meta block and the stations of a building in the usual form."""
    text = r"(?:[^<]++|<(?!/?(?:li|div)[\s/>]))*+"
    entry = rf"{text}<div[^<>]*+(>{text})</div>"
    stations = rf"(>(?:[^<]++|<div[^<>]*+>{text}</div>|<(?!/?(?:li|div)[\s/>]))*+)</li>"
    meta = [R.part(b, "li", p.meta_class, f">{entry}{entry}", k) for k in (1, 2)]
    return R.joined([
        R.part(b, "div", p.title_class), R.part(b, "li", p.address_class), *meta,
        F.concat(F.lit(R.KEPT), R.part(b, "li", p.stations_class, stations)),
    ])


def _unit_parts_in(u: Column, p: SiteProfile) -> Column:
    """The six fields, the third cell and the link of a unit row in the usual form."""
    spans = [R.part(u, "span", getattr(p, cls)) for _, cls in _SPANS]
    link = F.concat(F.lit(R.KEPT), R.value(u, "a", p.link_class, "href"))
    return R.joined([*spans, R.nth(u, "td", 3), link])


def _if_complete(x: Column, parts, use, general: Column) -> Column:
    """``use(parts)`` of markup in the usual form, else ``general``."""
    # The general rules stand in the result once, since they make a large expression.
    usual = lambda j: F.when(~F.coalesce(R.complete(j), F.lit(False)), general).otherwise(use(j))
    return M.once(F.when(~x.startswith(R.KEPT), parts), usual)


def _header_texts(joined: Column, p: SiteProfile) -> Column:
    """Texts of a header's parts, followed by one for each station."""
    station = rf"(?i)<{R.classed('div', p.station_text_class)}[^<>]*+(>[^<]*+(?:<(?!/?div[\s/>])[^<]*+)*+)</div>"

    def with_stations(x: Column) -> Column:
        return F.concat(F.get(x, 0), F.array_join(F.regexp_extract_all(F.get(x, 1), F.lit(station), F.lit(1)), R.PART), F.lit(R.PART))

    return R.part_texts(M.once(F.split(joined, R.KEPT), with_stations))


def _unit_of(u: Column, p: SiteProfile) -> Column:
    general = M.once(M.once(_unit_raw(u, p), lambda r: _unit_parts(r, p)), _unit)
    none = F.lit(None).cast("string")

    def complete(t: Column) -> Column:
        fields = [F.get(t, k + 1).alias(name) for k, (name, _) in enumerate(_SPANS)]
        return F.struct(
            *fields, F.get(t, len(_SPANS) + 1).alias("apartment_floor"),
            F.substring(F.get(t, len(_SPANS) + 2), F.lit(3), F.lit(1 << 30)).alias("href"),
            F.lit("ok").alias("status"), none.alias("reason"),
        )

    return _if_complete(u, _unit_parts_in(u, p), lambda j: M.once(R.part_texts(j), complete), general)


def _building_of(b: Column, p: SiteProfile) -> Column:
    units = F.transform(_units_markup(b, p), lambda u: _unit_of(u, p))
    general = M.once(M.once(_building_raw(b, p), lambda r: _building_parts(r, p)), _building_header)

    def complete(t: Column) -> Column:
        return F.struct(
            F.get(t, 1).alias("property_name"), F.get(t, 2).alias("location"),
            F.filter(F.slice(t, 6, F.size(t) - 5), lambda s: s != "").alias("stations"),
            F.get(t, 3).alias("building_age"), F.get(t, 4).alias("building_type"),
            F.lit(None).cast("string").alias("abort_reason"),
        )

    header = _if_complete(b, _header_parts(b, p), lambda j: M.once(_header_texts(j, p), complete), general)
    return M.once(header, lambda h: F.struct(*[h[c].alias(c) for c in _HEADER], units.alias("units")))


def _building_raw(b: Column, p: SiteProfile) -> Column:
    return F.struct(
        M.first_element(b, "div", p.title_class).alias("name_el"),
        M.first_element(b, "li", p.address_class).alias("col1"),
        M.first_element(b, "li", p.stations_class).alias("col2"),
        M.first_element(b, "li", p.meta_class).alias("col3"),
    )


def _building_parts(r: Column, p: SiteProfile) -> Column:
    metas = M.elements(r["col3"], "div")
    # Header fields first, then the station entries: one decoder for all.
    own = F.array(r["name_el"], r["col1"], F.get(metas, 0), F.get(metas, 1))
    station_els = M.elements(r["col2"], "div", p.station_text_class)
    return F.struct(
        r["name_el"].alias("name_el"),
        r["col1"].alias("col1"),
        r["col2"].alias("col2"),
        r["col3"].alias("col3"),
        metas.alias("metas"),
        M.texts(F.concat(own, station_els)).alias("texts"),
    )


def _building_header(r: Column) -> Column:
    metas = r["metas"]
    reason = (
        F.when(r["name_el"].isNull(), "missing_name")
        .when(r["col1"].isNull(), "missing_col1")
        .when(r["col2"].isNull(), "missing_col2")
        .when(r["col3"].isNull(), "missing_col3")
        .when(F.size(metas) < 2, "missing_meta")
    )
    t = r["texts"]
    stations = F.filter(F.slice(t, 5, F.greatest(F.size(t) - 4, F.lit(0))), lambda s: s != "")
    return F.struct(
        F.get(t, 0).alias("property_name"),
        F.get(t, 1).alias("location"),
        F.when(r["col2"].isNotNull(), stations).alias("stations"),
        F.get(t, 2).alias("building_age"),
        F.get(t, 3).alias("building_type"),
        reason.alias("abort_reason"),
    )


def _unit_raw(u: Column, p: SiteProfile) -> Column:
    spans = F.transform(
        M.elements(u, "span"), lambda s: F.struct(s.alias("el"), M.class_tokens(s).alias("cls"))
    )
    return F.struct(
        spans.alias("spans"),
        M.elements(u, "td").alias("tds"),
        F.get(M.open_tags(u, "a", p.link_class), 0).alias("link"),
    )


def _with_class(cls: str):
    return lambda s: F.array_contains(s["cls"], cls)


def _unit_parts(r: Column, p: SiteProfile) -> Column:
    """Pick the first span of each price/plan class out of one scan of the row."""
    spans = [
        F.get(F.filter(r["spans"], _with_class(getattr(p, cls))), 0)["el"].alias(name)
        for name, cls in _SPANS
    ]
    # The six fields, the floor cell and the raw href: one decoder for all.
    texts = M.texts(F.array(*[s_ for s_ in spans], F.get(r["tds"], 2)), [M.raw_attribute(r["link"], "href")])
    return F.struct(*spans, r["tds"].alias("tds"), r["link"].alias("link"),
                    F.get(texts, len(_SPANS) + 1).alias("href"), texts.alias("texts"))


def _unit(r: Column) -> Column:
    any_span_missing = None
    for name, _ in _SPANS:
        missing = r[name].isNull()
        any_span_missing = missing if any_span_missing is None else (any_span_missing | missing)
    href = r["href"]
    third = F.get(r["tds"], 2)
    status = (
        F.when(any_span_missing, "skip")
        .when(r["link"].isNull(), "abort")
        .when(href.isNull(), "skip")
        .when(third.isNull(), "skip")
        .otherwise("ok")
    )
    reason = (
        F.when(any_span_missing, "missing_span")
        .when(r["link"].isNull(), "missing_link")
        .when(href.isNull(), "missing_href")
        .when(third.isNull(), "missing_cell")
    )
    t = r["texts"]
    fields = [F.get(t, i).alias(name) for i, (name, _) in enumerate(_SPANS)]
    return F.struct(
        *fields,
        F.get(t, len(_SPANS)).alias("apartment_floor"),
        href.alias("href"),
        status.alias("status"),
        reason.alias("reason"),
    )


def _walk(buildings: Column) -> Column:
    """Every building header and unit row of a page, in document order."""

    def per_building(b: Column, i: Column) -> Column:
        header = F.array(
            F.struct(
                i.alias("building_pos"),
                F.lit(None).cast("int").alias("unit_pos"),
                F.when(b["abort_reason"].isNotNull(), "abort").otherwise("header").alias("status"),
                b["abort_reason"].alias("reason"),
            )
        )
        units = F.transform(
            b["units"],
            lambda u, j: F.struct(
                i.alias("building_pos"),
                j.alias("unit_pos"),
                u["status"].alias("status"),
                u["reason"].alias("reason"),
            ),
        )
        return F.concat(header, units)

    return F.flatten(F.transform(buildings, per_building))


@lru_cache(maxsize=16)
def _parse_columns(profile: SiteProfile, texts: bool, gateway) -> tuple[Column, Column, Column, Column]:
    """The expressions that parse a page, with its texts or its structure only.

    Putting them together takes seconds, so each is made once per ``gateway`` to the JVM and used by every job
    and every micro-batch.
    """
    block = soft_block(page_title(F.col("html")), profile)
    read = _building_of if texts else _building_status_only
    found = F.transform(_buildings_markup(F.col("html"), profile), lambda b: read(b, profile))
    buildings = F.when(~F.col("is_soft_block"), found).otherwise(F.array())
    cut = F.array_position(F.transform("walk", lambda e: e["status"] == "abort"), True).cast("int")
    return block, buildings, _walk(F.col("buildings")), cut


def _parse(pages: DataFrame, profile: SiteProfile, texts: bool) -> DataFrame:
    block, buildings, walk, cut = _parse_columns(profile, texts, SparkContext._gateway)
    staged = pages.withColumn("is_soft_block", block).withColumn("buildings", buildings).drop("html")
    return staged.withColumn("walk", walk).withColumn("cut", cut)


def parse_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add the parsed page to each capture row.

    Adds ``is_soft_block``, ``buildings`` (array of building structs, each with
    its ``units``), ``walk`` and the abort point ``cut`` (1-based index into
    ``walk``, 0 when the page runs to its end).  Blocked pages get no
    buildings.  The body column is dropped once parsed.
    """
    return _parse(pages, profile, texts=True)


def explode_outer(array_col: str, pos: str, value: str) -> list[Column]:
    """Position and value columns of an exploded array.

    The outer form is used on purpose: a plain explode makes the optimizer
    add a ``size(array) > 0`` filter below the projection that computes the
    array, which would parse every page twice.  Callers drop the null row an
    empty array leaves.
    """
    return [F.posexplode_outer(array_col).alias(pos, value)]


def where_parsed(df: DataFrame, cond) -> DataFrame:
    """Keep the rows where ``cond(row_struct)`` holds, evaluated after parsing.

    A plain filter on a parsed column is moved by the optimizer below the
    projections that compute it, which evaluates the page parse a second
    time inside the filter.  Packing the row into a one-element array and
    filtering that array keeps the condition where it is written.
    """
    cols = df.columns
    packed = F.filter(F.array(F.struct(F.lit(True).alias("_keep"), *[F.col(c) for c in cols])), cond)
    return df.select(F.inline_outer(packed)).filter(F.col("_keep").isNotNull()).drop("_keep")


# --- structure only --------------------------------------------------------------


def _unit_facts(u: Column, p: SiteProfile) -> Column:
    return F.struct(
        M.span_class_tokens(u).alias("tokens"),
        F.get(M.open_tags(u, "a", p.link_class), 0).alias("link"),
        M.count_open_tags(u, "td").alias("n_td"),
    )


def _unit_status_only(f: Column, p: SiteProfile) -> Column:
    # ``f`` holds the row's facts once; lambdas get no common-subexpression
    # elimination, so nothing here re-scans the row.
    span_missing = None
    for _, cls in _SPANS:
        missing = ~F.array_contains(f["tokens"], getattr(p, cls))
        span_missing = missing if span_missing is None else (span_missing | missing)
    no_link = f["link"].isNull()
    no_href = M.raw_attribute(f["link"], "href").isNull()
    few_cells = f["n_td"] < 3
    status = (
        F.when(span_missing, "skip").when(no_link, "abort").when(no_href, "skip")
        .when(few_cells, "skip").otherwise("ok")
    )
    reason = (
        F.when(span_missing, "missing_span").when(no_link, "missing_link")
        .when(no_href, "missing_href").when(few_cells, "missing_cell")
    )
    return F.struct(status.alias("status"), reason.alias("reason"))


def _building_facts(b: Column, p: SiteProfile) -> Column:
    col3 = M.first_element(b, "li", p.meta_class)
    return F.struct(
        M.has_open_tag(b, "div", p.title_class).alias("has_name"),
        M.has_open_tag(b, "li", p.address_class).alias("has_col1"),
        M.has_open_tag(b, "li", p.stations_class).alias("has_col2"),
        col3.isNotNull().alias("has_col3"),
        M.count_open_tags(col3, "div").alias("n_meta"),
    )


def _header_status(f: Column) -> Column:
    return (
        F.when(~f["has_name"], "missing_name")
        .when(~f["has_col1"], "missing_col1")
        .when(~f["has_col2"], "missing_col2")
        .when(~f["has_col3"], "missing_col3")
        .when(f["n_meta"] < 2, "missing_meta")
    )


def _building_status_only(b: Column, p: SiteProfile) -> Column:
    """Whether a building and its units are read; those of the usual form are complete."""
    complete = F.struct(F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"))

    def unit(u: Column) -> Column:
        general = M.once(_unit_facts(u, p), lambda f: _unit_status_only(f, p))
        return _if_complete(u, _unit_parts_in(u, p), lambda _: complete, general)

    units = F.transform(_units_markup(b, p), unit)
    reason = _if_complete(b, _header_parts(b, p), lambda _: F.lit(None).cast("string"), M.once(_building_facts(b, p), _header_status))
    return F.struct(reason.alias("abort_reason"), units.alias("units"))


def parse_structure(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Like :func:`parse_pages`, but only what decides records: which
    elements exist and each unit's status.  No text is taken, so entities
    and white space need no work; ``buildings`` holds ``abort_reason`` and
    ``units`` (status, reason) only."""
    return _parse(pages, profile, texts=False)


def _before_cut() -> Column:
    """The part of the walk before the abort point."""
    n = F.when(F.col("cut") > 0, F.col("cut") - 1).otherwise(F.size("walk"))
    return F.slice("walk", 1, n)


def page_counts(parsed: DataFrame) -> DataFrame:
    """Per page: abort point and unit counts, from the parsed page."""
    before = _before_cut()
    abort_at = F.when(F.col("cut") > 0, F.get(F.col("walk"), F.col("cut") - 1))
    units_total = F.size(F.filter("walk", lambda e: e["unit_pos"].isNotNull()))
    emitted = F.size(F.filter(before, lambda e: e["status"] == "ok"))
    skipped = F.size(F.filter(before, lambda e: e["status"] == "skip"))
    return (
        parsed.withColumn("_abort", abort_at)
        .withColumn("units_total", units_total)
        .withColumn("n_records", emitted)
        .withColumn("units_skipped", skipped)
    )


def listing_rows(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per emitted unit: building and unit fields, positions, the
    capture's other columns kept."""
    abort_at = F.when(F.col("cut") > 0, F.get(F.col("walk"), F.col("cut") - 1))
    keep = [c for c in parsed.columns if c not in ("buildings", "walk", "cut")]
    b = (
        parsed.withColumn("_ab", abort_at["building_pos"])
        .withColumn("_au", abort_at["unit_pos"])
        .withColumn("_cut", F.col("cut"))
        .select(*keep, "_ab", "_au", "_cut", *explode_outer("buildings", "building_pos", "_b"))
        .filter(F.col("building_pos").isNotNull())
        .filter((F.col("_cut") == 0) | (F.col("building_pos") < F.col("_ab"))
                | ((F.col("building_pos") == F.col("_ab")) & F.col("_au").isNotNull()))
    )
    u = b.select(
        *keep, "_ab", "_au", "building_pos", "_b", *explode_outer("_b.units", "unit_pos", "_u")
    ).filter(
        F.col("unit_pos").isNotNull()
        & (F.col("_u.status") == "ok")
        & (
            (F.col("_ab").isNull())
            | (F.col("building_pos") < F.col("_ab"))
            | (F.col("unit_pos") < F.col("_au"))
        )
    )
    return u


def record_columns(rows: DataFrame, ts_col: str, profile: SiteProfile = DEFAULT_PROFILE) -> list[Column]:
    """The 18 record fields from exploded listing rows."""
    url = F.concat(F.lit(profile.origin), F.col("_u.href"))
    return [
        F.lit(profile.schema_version).cast("int").alias("schema_version"),
        F.lit(profile.source).alias("source"),
        crawl_ts(F.col(ts_col)).alias("crawl_ts"),
        F.col("listing_page").cast("int").alias("listing_page"),
        F.col("_b.property_name").alias("property_name"),
        F.col("_b.location").alias("location"),
        F.col("_b.stations").alias("stations"),
        F.col("_u.monthly_rent").alias("monthly_rent"),
        F.col("_u.management_fee").alias("management_fee"),
        F.col("_u.deposit").alias("deposit"),
        F.col("_u.gratuity").alias("gratuity"),
        F.col("_u.apartment_floor").alias("apartment_floor"),
        F.col("_u.madori").alias("madori"),
        F.col("_u.menseki").alias("menseki"),
        F.col("_b.building_age").alias("building_age"),
        F.col("_b.building_type").alias("building_type"),
        url.alias("url"),
        F.sha1(url).alias("url_key"),
    ]


def crawl_ts(ts: Column) -> Column:
    """Record time text, e.g. 2025-01-02T03:04:05+00:00Z (session in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx'Z'")
