"""Listing analyses against plain-Python results on the same tables."""

import datetime as dt
from collections import defaultdict

import pytest

import listing_brute as LB
from roomflow.plans import listings


def _same(df, expected, cols):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        return v

    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    exp = sorted((tuple(norm(r[c]) for c in cols) for r in expected), key=repr)
    assert got == exp


@pytest.fixture(scope="module")
def case(data_dir):
    root = f"{data_dir}/sf0.01"
    recs = LB.all_records(root)
    return root, recs, LB.current(recs)


def test_listings_current(spark, case, tmp_path):
    root, recs, cur = case
    cols = ["url_key", "url", "first_seen", "last_seen", "n_records", "n_places", "prefecture", "city",
            "property_name", "location", "monthly_rent", "madori", "menseki", "apartment_floor"]
    _same(listings.listings_current(spark, root, str(tmp_path)), list(cur.values()), cols)


def test_numeric_fields(spark, case):
    root, recs, cur = case
    exp = [dict(url_key=k, rent_yen=LB.money(r["monthly_rent"]), management_fee_yen=LB.money(r["management_fee"]),
                deposit_yen=LB.money(r["deposit"]), gratuity_yen=LB.money(r["gratuity"]), area_m2=LB.area(r["menseki"]),
                floor_no=LB.floor(r["apartment_floor"]), age_years=LB.age(r["building_age"]),
                building_floors=LB.storeys(r["building_type"])) for k, r in cur.items()]
    _same(listings.listing_numeric_fields(spark, root), exp, list(exp[0].keys()))


def test_station_access(spark, case):
    root, recs, cur = case
    exp = []
    for k, r in cur.items():
        for i, raw in enumerate(r["stations"]):
            line, st, bus, walk = LB.station(raw)
            exp.append(dict(url_key=k, station_pos=i, line=line, station=st, bus_min=bus, walk_min=walk, raw=raw))
    _same(listings.station_access(spark, root), exp, list(exp[0].keys()))


def test_churn_changes_lifetimes(spark, case):
    root, recs, cur = case
    _same(listings.listing_churn(spark, root), LB.churn(recs),
          ["prefecture", "city", "crawl_date", "prev_crawl_date", "n_listings", "n_new", "n_gone", "n_kept"])
    _same(listings.rent_changes(spark, root), LB.rent_changes(recs),
          ["url_key", "crawl_date", "prev_crawl_date", "prev_rent", "monthly_rent"])
    _same(listings.unit_lifetimes(spark, root), LB.lifetimes(recs),
          ["url_key", "first_seen", "last_seen", "n_days", "span_days", "max_gap_days"])


def test_building_entities(spark, case):
    root, recs, cur = case
    _same(listings.building_entities(spark, root), LB.entities(recs),
          ["property_name", "location", "entity_key", "n_nodes", "n_listings"])


def test_top_rent_per_area(spark, case):
    root, recs, cur = case
    by = defaultdict(list)
    for k, r in cur.items():
        rent, a = LB.money(r["monthly_rent"]), LB.area(r["menseki"])
        if rent is not None and a is not None and a > 0:
            by[(r["prefecture"], r["city"])].append((-(rent / a), k, rent, a))
    exp = []
    for (p, c), xs in by.items():
        for i, (neg, k, rent, a) in enumerate(sorted(xs)[:10], 1):
            exp.append(dict(prefecture=p, city=c, rank=i, url_key=k, yen_per_m2=-neg, rent_yen=rent, area_m2=a))
    _same(listings.top_rent_per_area(spark, root), exp, list(exp[0].keys()))


def test_a_long_chain_of_buildings_is_one_entity(spark):
    from roomflow.operators.listings import building_entities

    # Building i shares one listing with building i + 1; the last one stands alone.
    rows = [(f"b{i}", None if i == 7 else "x", f"k{k:04d}") for i in range(1000) for k in (i, i + 1)] + [("alone", "x", "z")]
    found = building_entities(spark.createDataFrame(rows, "property_name string, location string, url_key string")).collect()
    assert {(r.entity_key, r.n_nodes, r.n_listings) for r in found} == {("k0000", 1000, 1001), ("z", 1, 1)}
    assert len(found) == 1001
