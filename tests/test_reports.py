"""Planning and audit reports against plain-Python results."""

import datetime as dt
from collections import defaultdict

import pytest

import brute as B
from roomflow.plans import audit, planning


@pytest.fixture(scope="module")
def base(data_dir):
    root = f"{data_dir}/odd"
    caps = B.unique_captures(root)
    log = B.attempt_log(caps)
    outs = B.page_outcomes(log)
    front = B.frontier(root, caps)
    return root, caps, log, outs, front


def _same(df, cols, expected):
    got = sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_gave_up_pages(spark, base):
    root, caps, log, outs, front = base
    status = {c["capture_id"]: c["http_status"] for c in caps}
    exp = []
    for o in outs:
        if o["outcome"] != "gave_up":
            continue
        hist = [a for a in log if (a["run_id"], a["listing_page"]) == (o["run_id"], o["listing_page"])]
        exp.append((o["run_id"], o["listing_page"], o["last_attempt"],
                    sum(a["page_class"] == "soft_block" for a in hist), sum(a["page_class"] == "empty" for a in hist),
                    sum(1 for a in hist if status[a["capture_id"]] is not None and 400 <= status[a["capture_id"]] <= 599)))
    _same(audit.gave_up_pages(spark, root), ["run_id", "listing_page", "last_attempt", "n_soft_block", "n_empty",
                                              "n_http_error"], exp)


def test_unresolved_and_history(spark, base):
    root, caps, log, outs, front = base
    probes = defaultdict(list)
    for c in caps:
        if c["is_probe"]:
            probes[(c["crawl_date"], c["prefecture"], c["city"])].append(c)
    unresolved = {(f["crawl_date"], f["prefecture"], f["city"]) for f in front if not f["pages_resolved"]}
    exp = []
    for k in unresolved:
        ps = probes.get(k, [])
        exp.append((*k, len(ps), tuple(sorted({B.page_count(c["html"]) for c in ps})),
                    sum(1 for c in ps if B.is_block(c["html"]))))
    got = [(r.crawl_date, r.prefecture, r.city, r.n_probes, tuple(r.counts_seen), r.n_blocked_probes)
           for r in planning.unresolved_page_counts(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)

    totals = {}
    for f in front:
        if f["pages_resolved"]:
            totals[(f["prefecture"], f["city"], f["crawl_date"])] = f["total_pages"]
    by_place = defaultdict(list)
    for (p, c, d), n in totals.items():
        by_place[(p, c)].append((d, n))
    exp_h = []
    for (p, c), ds in by_place.items():
        ds.sort()
        prev = (None, None)
        for d, n in ds:
            exp_h.append((p, c, d, n, prev[0], prev[1], None if prev[1] is None else n - prev[1]))
            prev = (d, n)
    _same(planning.page_count_history(spark, root),
          ["prefecture", "city", "crawl_date", "total_pages", "prev_crawl_date", "prev_total_pages", "delta"], exp_h)


def test_missing_days_and_unplanned(spark, base):
    root, caps, log, outs, front = base
    progress = B.crawl_progress(caps, front, outs)
    places = {(r["prefecture"], r["city"]) for r in B.rows(root, "locations")}
    lo, hi = min(c["crawl_date"] for c in caps), max(c["crawl_date"] for c in caps)
    runs = defaultdict(list)
    for p in progress:
        runs[(p["prefecture"], p["city"], p["crawl_date"])].append(p)
    exp = []
    d = lo
    while d <= hi:
        for p, c in places:
            rs = runs.get((p, c, d), [])
            if not any(r["done"] for r in rs):
                exp.append((p, c, d, len(rs), "no_run" if not rs else "unfinished"))
        d += dt.timedelta(days=1)
    _same(planning.missing_crawl_days(spark, root), ["prefecture", "city", "crawl_date", "n_runs", "reason"], exp)

    planned = {(f["crawl_date"], f["prefecture"], f["city"], f["listing_page"]) for f in front}
    totals = {(f["crawl_date"], f["prefecture"], f["city"]): f["total_pages"] for f in front}
    groups = defaultdict(list)
    for c in caps:
        if not c["is_probe"]:
            groups[(c["crawl_date"], c["prefecture"], c["city"], c["listing_page"])].append(c)
    exp_u = []
    for k, cs in groups.items():
        if k in planned:
            continue
        t = totals.get(k[:3])
        exp_u.append((*k, len(cs), len({c["run_id"] for c in cs}), t, "not_planned_place" if t is None else "beyond_total"))
    _same(planning.unplanned_pages(spark, root), ["crawl_date", "prefecture", "city", "listing_page", "n_captures",
                                                   "n_runs", "total_pages", "reason"], exp_u)
