"""Listing versions, the search table, and publishing the log's next file, against plain Python."""

import os
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute as B
import html_oracle as O
import listing_brute as LB
from roomflow.operators import attempts as A
from roomflow.operators import frontier as FR
from roomflow.operators import listings as L
from roomflow.plans import audit, listings, publishing
from roomflow.sources import archive as AR
from roomflow.sources import storage as ST
from roomflow.sources import tables as T

BOTH = ("captures", "captures_next")
STATE = ["property_name", "monthly_rent", "management_fee", "deposit", "gratuity"]


def _rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def _versions(records):
    days = defaultdict(dict)
    for r in records:
        state = (LB.ts(r["crawl_ts"]), *[r[f] for f in STATE])
        day = days[r["url_key"]]
        day[r["crawl_date"]] = max(state, day.get(r["crawl_date"], state))
    out = []
    for key, by_date in days.items():
        runs = []
        for date, (_, *state) in sorted(by_date.items()):
            if not runs or runs[-1][1] != state:
                runs.append(([], state))
            runs[-1][0].append(date)
        for i, (dates, state) in enumerate(runs):
            valid_to = runs[i + 1][0][0] if i + 1 < len(runs) else None
            out.append((key, i + 1, dates[0], valid_to, dates[-1], len(dates), *state))
    return out


def test_listing_versions(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    records = LB.all_records(root)
    for page in AR.read_capture_archive(T.read_archive_pages(spark, root)).collect():
        if page.html and O.title(O.parse(page.html)) not in B.BLOCK_TITLES:
            at = {"crawl_date": page.crawl_date, "crawl_ts": page.fetch_ts.strftime("%Y-%m-%dT%H:%M:%S")}
            records += [dict(fields, **at) for _, _, fields in O.records(page.html)]
    found = listings.listing_versions(spark, root, str(tmp_path / "out"))
    assert _rounded(found.collect()) == _rounded(_versions(records))
    assert spark.read.parquet(str(tmp_path / "out")).count() == found.count()


def test_versions_return_to_earlier_states(spark):
    # Made-up listing: seen on five dates, its rent goes up and back down.
    rows = [("k", f"2026-01-0{d}", f"2026-01-0{d}T{h:02d}:00:00+00:00Z", "n", rent, "-", "-", "-") for d, h, rent in
            [(1, 1, "5"), (2, 1, "5"), (4, 1, "6"), (4, 2, "5"), (5, 1, "6"), (5, 1, "7"), (6, 1, "5"), (6, 1, "5")]]
    records = spark.createDataFrame(rows, "url_key string, crawl_date string, crawl_ts string, " + ", ".join(f"{c} string" for c in STATE))
    found = L.versions(records.withColumn("crawl_date", F.to_date("crawl_date"))).orderBy("version").collect()
    assert [(r.valid_from.day, r.last_seen.day, r.n_days, r.monthly_rent) for r in found] == [(1, 4, 3, "5"), (5, 5, 1, "7"), (6, 6, 1, "5")]


def test_search_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    flats, peers, latest = [], defaultdict(list), {}
    for key, c in LB.current(LB.all_records(root)).items():
        add = lambda *names: None if None in (v := [LB.money(c[n]) for n in names]) else sum(v)
        monthly, area = add("monthly_rent", "management_fee"), LB.area(c["menseki"])
        walks = [w for _, _, bus, w in map(LB.station, c["stations"]) if bus is None and w is not None]
        cost = monthly / area if monthly is not None and area else None
        place = (c["prefecture"], c["city"])
        latest[place] = max(c["last_seen"], latest.get(place, c["last_seen"]))
        if cost is not None:
            peers[place, c["madori"]].append(cost)
        flats.append((key, c, place, monthly, add("deposit", "gratuity"), min(walks, default=None), cost))
    expected = []
    for key, c, place, monthly, upfront, walk, cost in flats:
        median = statistics.median(peers[place, c["madori"]]) if peers[place, c["madori"]] else None
        vs = cost / median if cost is not None and median else None
        expected.append((key, monthly, upfront, walk, (latest[place] - c["last_seen"]).days, cost, median, vs))
    found = listings.rental_search_table(spark, root, str(tmp_path / "out")).select(
        "url_key", "monthly_cost_yen", "upfront_yen", "walk_min", "days_unseen", "cost_per_m2", "peer_median", "vs_peers"
    )
    assert _rounded(found.collect()) == _rounded(expected)


def test_medians_are_exact_in_groups_of_any_size(spark):
    pick = random.Random(4)
    groups = {i: [pick.choice([pick.random(), 0.5, 1.0]) for _ in range(size)] for i, size in enumerate([1, 2, 3, 4, 25, 1000, 60_001])}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(0, None), (99, None)]
    found = L.medians(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()
    assert {r.g: r.median for r in found} == {g: statistics.median(v) for g, v in groups.items()}


def test_next_file_is_published_on_top(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", str(tmp_path)

    def published(tables):
        caps = B.unique_captures(root, tables)
        log = B.attempt_log(caps)
        count = {a["capture_id"]: a["n_records"] for a in log}
        pages = {(p["crawl_date"], p["prefecture"], p["city"], p["listing_page"]): p["published_capture_id"] for p in B.latest_captures(log)}
        return {k: (c, count[c]) for k, c in pages.items() if c is not None}, B.publish_listings(caps, log)

    (before, _), (after, records) = published(BOTH[:1]), published(BOTH)
    expected = []
    for page in before.keys() | after.keys():
        (old, n_old), (new, n_new) = before.get(page, (None, 0)), after.get(page, (None, 0))
        if old != new:
            expected.append((*page, "added" if old is None else "removed" if new is None else "replaced", old, new, n_old, n_new))
    fields = ["crawl_date", "prefecture", "city", "listing_page", "crawl_ts", "property_name", "monthly_rent", "url_key"]
    for _ in range(2):  # again: nothing changes
        assert _rounded(publishing.publish_next_captures(spark, root, out).collect()) == _rounded(expected)
        held = ST.read_listings(spark, os.path.join(out, "data/raw/heyanavi")).select(*fields).collect()
        assert _rounded(held) == _rounded([tuple(r[f] for f in fields) for r in records])


def test_pages_out_of_order(spark, data_dir, monkeypatch):
    runs = defaultdict(list)
    for c in B.unique_captures(f"{data_dir}/sf0.01", BOTH):
        if not c["is_probe"]:
            runs[c["run_id"], c["crawl_date"], c["prefecture"], c["city"]].append((c["fetch_seq"], c["listing_page"]))
    expected = []
    for run, fetches in runs.items():
        before = lambda seq: max((p for s, p in fetches if s < seq), default=0)
        for page in {p for _, p in fetches}:
            own = [s for s, p in fetches if p == page]
            late = [s for s in own if before(s) > page]
            if late:
                expected.append((*run, page, len(own), len(late), min(late), before(min(late))))
    assert expected
    for block in (A.FETCHES_AT_ONCE, 3):
        monkeypatch.setattr(A, "FETCHES_AT_ONCE", block)
        assert _rounded(audit.run_page_order(spark, f"{data_dir}/sf0.01").collect()) == _rounded(expected)


@pytest.mark.parametrize("total", [0, 1, 10_000, 10_001, 20_000_000])
def test_plans_of_any_number_of_pages(spark, total):
    places = T.seed_locations(spark, [("p", "c")])
    probes = spark.createDataFrame([("p", "c", 1, 1, 1, total)], "prefecture string, city string, run_id long, fetch_seq long, capture_id long, page_count int")
    probes = probes.withColumn("crawl_date", F.to_date(F.lit("2026-01-01")))
    found = FR.plan_frontier(places, probes.select("crawl_date"), probes)
    row = found.agg(F.count("*"), F.min("listing_page"), F.max("listing_page"), F.sum("listing_page")).first()
    assert tuple(row) == ((total, 1, total, total * (total + 1) // 2) if total else (0, None, None, None))
