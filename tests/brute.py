"""Brute-force, single-process computation of the capture jobs' results.

Independent of the library: plain Python over rows read with pyarrow, pages
read with the stdlib-parser helper in ``html_oracle``.  Tests compare the
Spark jobs with these results on small tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq

import html_oracle as O

BLOCK_TITLES = ("【HEYANAVI】アクセス集中に関するお詫び", "【HEYANAVI】 ページを表示できません。")
ORIGIN = "https://heyanavi.example"
FULL = "０１２３４５６７８９"


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def unique_captures(root, tables=("captures",)):
    seen = {}
    for name in tables:
        for r in rows(root, name):
            seen.setdefault(r["capture_id"], r)
    return list(seen.values())


def title_of(html):
    if not html:
        return None
    return O.title(O.parse(html))


def is_block(html):
    return title_of(html) in BLOCK_TITLES


def page_count(html):
    if not html:
        return 1
    root = O.parse(html)
    pager = root.find("ol", "pagination-parts")
    if pager is None:
        return 1
    lis = pager.find_all("li")
    if not lis:
        return 1
    t = lis[-1].text().translate(str.maketrans(FULL, "0123456789"))
    import re

    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        if -2**31 <= v < 2**31:
            return v
    return 1


def classify(c):
    html = c["html"]
    if html and is_block(html):
        return "soft_block", 0
    n = len(O.records(html)) if html else 0
    return ("ok" if n > 0 else "empty"), n


def attempt_log(caps):
    hist = defaultdict(list)
    for c in caps:
        if c["is_probe"]:
            continue
        hist[(c["run_id"], c["listing_page"])].append(c)
    out = []
    for key, cs in hist.items():
        cs.sort(key=lambda c: (c["fetch_seq"], c["capture_id"]))
        for i, c in enumerate(cs, 1):
            cls, n = classify(c)
            terminal = cls == "ok" or (cls == "empty" and i >= 20)
            out.append(dict(run_id=c["run_id"], crawl_date=c["crawl_date"], prefecture=c["prefecture"],
                            city=c["city"], listing_page=c["listing_page"], attempt=i,
                            fetch_seq=c["fetch_seq"], capture_id=c["capture_id"], n_records=n,
                            page_class=cls, terminal=terminal))
            if terminal:
                break
    return out


def page_outcomes(log):
    by = defaultdict(list)
    for a in log:
        by[(a["run_id"], a["listing_page"])].append(a)
    out = []
    for (run, page), as_ in by.items():
        last = max(as_, key=lambda a: a["attempt"])
        if last["terminal"]:
            outcome = "written" if last["page_class"] == "ok" else "gave_up"
        else:
            outcome = "pending"
        out.append(dict(run_id=run, crawl_date=last["crawl_date"], prefecture=last["prefecture"],
                        city=last["city"], listing_page=page, outcome=outcome,
                        last_attempt=last["attempt"],
                        n_records=last["n_records"] if outcome == "written" else 0))
    return out


def latest_captures(log):
    by = defaultdict(list)
    for a in log:
        by[(a["crawl_date"], a["prefecture"], a["city"], a["listing_page"])].append(a)
    out = []
    for key, as_ in by.items():
        as_.sort(key=lambda a: (a["run_id"], a["fetch_seq"], a["capture_id"]))
        arch = as_[-1]
        pubs = [a for a in as_ if a["n_records"] > 0]
        pub = pubs[-1] if pubs else None
        out.append(dict(crawl_date=key[0], prefecture=key[1], city=key[2], listing_page=key[3],
                        archive_capture_id=arch["capture_id"], archive_run_id=arch["run_id"],
                        published_capture_id=pub["capture_id"] if pub else None,
                        published_run_id=pub["run_id"] if pub else None))
    return out


def frontier(root, caps):
    places = {(r["prefecture"], r["city"]) for r in rows(root, "locations")}
    dates = {c["crawl_date"] for c in caps}
    probes = defaultdict(list)
    for c in caps:
        if c["is_probe"]:
            probes[(c["crawl_date"], c["prefecture"], c["city"])].append(c)
    out = []
    for d in dates:
        for p, ci in places:
            ps = sorted(probes.get((d, p, ci), []), key=lambda c: (c["run_id"], c["fetch_seq"], c["capture_id"]))
            total = None
            for c in ps:
                n = page_count(c["html"])
                if n != 1:
                    total = n
                    break
            if total is None:
                pages, total, resolved = [1], 1, False
            else:
                pages, resolved = list(range(1, total + 1)), True
            for pg in pages:
                out.append(dict(crawl_date=d, prefecture=p, city=ci, listing_page=pg, total_pages=total,
                                pages_resolved=resolved,
                                page_url=f"{ORIGIN}/rent/{p}/sa_{ci}/?page={pg}&pc=50"))
    return out


def crawl_progress(caps, front, outcomes):
    runs = {}
    for c in caps:
        runs.setdefault(c["run_id"], (c["crawl_date"], c["prefecture"], c["city"]))
    planned = defaultdict(set)
    for f in front:
        planned[(f["crawl_date"], f["prefecture"], f["city"])].add(f["listing_page"])
    oc = {(o["run_id"], o["listing_page"]): o for o in outcomes}
    out = []
    for run, loc in runs.items():
        pages = planned.get(loc, set())
        w = [oc[(run, p)] for p in pages if (run, p) in oc and oc[(run, p)]["outcome"] == "written"]
        g = [oc[(run, p)] for p in pages if (run, p) in oc and oc[(run, p)]["outcome"] == "gave_up"]
        total = len(pages)
        open_ = total - len(w) - len(g)
        out.append(dict(run_id=run, crawl_date=loc[0], prefecture=loc[1], city=loc[2], total_pages=total,
                        pages_written=len(w), pages_gave_up=len(g), pages_open=open_,
                        records_written=sum(o["n_records"] for o in w), done=open_ == 0 and total > 0))
    return out


def refetch_worklist(caps, front, outcomes):
    runs = {}
    for c in caps:
        runs.setdefault(c["run_id"], (c["crawl_date"], c["prefecture"], c["city"]))
    oc = {(o["run_id"], o["listing_page"]): o for o in outcomes}
    out = []
    for run, loc in runs.items():
        for f in front:
            if (f["crawl_date"], f["prefecture"], f["city"]) != loc:
                continue
            o = oc.get((run, f["listing_page"]))
            if o and o["outcome"] in ("written", "gave_up"):
                continue
            out.append(dict(run_id=run, crawl_date=loc[0], prefecture=loc[1], city=loc[2],
                            listing_page=f["listing_page"], page_url=f["page_url"],
                            next_attempt=o["last_attempt"] + 1 if o else 1,
                            delay_s=3 * 1.2 ** o["last_attempt"] if o else None))
    return out


def crawl_ts(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S") + "+00:00Z"


def publish_listings(caps, log):
    by_id = {c["capture_id"]: c for c in caps}
    out = []
    for lc in latest_captures(log):
        cid = lc["published_capture_id"]
        if cid is None:
            continue
        c = by_id[cid]
        for b, u, f in O.records(c["html"], ORIGIN):
            out.append(dict(capture_id=cid, building_pos=b, unit_pos=u, crawl_date=c["crawl_date"],
                            prefecture=c["prefecture"], city=c["city"], crawl_ts=crawl_ts(c["fetch_ts"]),
                            listing_page=c["listing_page"], **f))
    return out


def url_key(url):
    return hashlib.sha1(url.encode("utf-8")).hexdigest()
