"""Plain-Python results of the listing analyses, from published records."""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

import brute as B
import test_shards as TS

FULL = str.maketrans("０１２３４５６７８９", "0123456789")
STRIP = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def shard_records(root):
    out = []
    for r in pq.read_table(f"{root}/shard_lines.parquet").to_pylist():
        if TS.reason(r["object_key"], r["line"]) is None:
            obj = json.loads(r["line"])
            m = TS.KEY.fullmatch(r["object_key"])
            out.append(dict(obj, crawl_date=dt.date.fromisoformat(m.group(1)), prefecture=m.group(2),
                            city=m.group(3), src=0, line_no=r["line_no"], building_pos=None, unit_pos=None))
    return out


def all_records(root):
    caps = B.unique_captures(root)
    pub = B.publish_listings(caps, B.attempt_log(caps))
    recs = [dict(r, src=1, line_no=None) for r in pub]
    return shard_records(root) + recs


def ts(s):
    return dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")


def order(r):
    return (r["crawl_date"], ts(r["crawl_ts"]), r["src"], r["prefecture"], r["city"], r["listing_page"],
            r["line_no"] or 0, r["building_pos"] or 0, r["unit_pos"] or 0)


def current(records):
    by = defaultdict(list)
    for r in records:
        by[r["url_key"]].append(r)
    out = {}
    for k, rs in by.items():
        last = max(rs, key=order)
        out[k] = dict(last, first_seen=min(r["crawl_date"] for r in rs), last_seen=max(r["crawl_date"] for r in rs),
                      n_records=len(rs), n_places=len({(r["prefecture"], r["city"]) for r in rs}))
    return out


def norm(t):
    return (t or "").strip(STRIP).translate(FULL) if t is not None else None


def money(t):
    t = norm(t)
    if t is None:
        return None
    if t == "-":
        return 0
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)万円", t)
    if m:
        return int((Decimal(m.group(1)) * 10000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    m = re.fullmatch(r"([0-9][0-9,]*)円", t)
    if m:
        return int(m.group(1).replace(",", ""))
    return None


def area(t):
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)m2", norm(t) or "")
    return float(m.group(1)) if m else None


def floor(t):
    t = norm(t) or ""
    m = re.fullmatch(r"B([0-9]+)階", t)
    if m:
        return -int(m.group(1))
    m = re.fullmatch(r"([0-9]+)(?:-[0-9]+)?階", t)
    return int(m.group(1)) if m else None


def age(t):
    t = norm(t) or ""
    if t == "新築":
        return 0
    m = re.fullmatch(r"築([0-9]+)年", t)
    return int(m.group(1)) if m else None


def storeys(t):
    t = norm(t) or ""
    if t == "平屋":
        return 1
    m = re.fullmatch(r"(?:地下[0-9]+地上)?([0-9]+)階建", t)
    return int(m.group(1)) if m else None


def station(raw):
    line = raw.split("/", 1)[0] if "/" in raw else None
    rest = raw.split("/", 1)[1] if "/" in raw else raw
    st = re.match(r"[^ 　]*", rest).group(0)
    d = raw.translate(FULL)
    bus = re.search(r"バス([0-9]+)分", d)
    walks = re.findall(r"歩([0-9]+)分", d)
    return line, st, int(bus.group(1)) if bus else None, int(walks[-1]) if walks else None


def churn(records):
    seen = defaultdict(set)
    for r in records:
        seen[(r["prefecture"], r["city"], r["crawl_date"])].add(r["url_key"])
    dates = defaultdict(list)
    for p, c, d in seen:
        dates[(p, c)].append(d)
    out = []
    for (p, c), ds in dates.items():
        ds.sort()
        for prev, d in zip(ds, ds[1:]):
            a, b = seen[(p, c, d)], seen[(p, c, prev)]
            out.append(dict(prefecture=p, city=c, crawl_date=d, prev_crawl_date=prev, n_listings=len(a),
                            n_new=len(a - b), n_gone=len(b - a), n_kept=len(a & b)))
    return out


def rent_changes(records):
    days = defaultdict(set)
    for r in records:
        days[(r["url_key"], r["crawl_date"])].add(r["monthly_rent"])
    by = defaultdict(list)
    for (k, d), rents in days.items():
        if len(rents) == 1:
            by[k].append((d, next(iter(rents))))
    out = []
    for k, ds in by.items():
        ds.sort()
        for (pd, pr), (d, r) in zip(ds, ds[1:]):
            if pr != r:
                out.append(dict(url_key=k, crawl_date=d, prev_crawl_date=pd, prev_rent=pr, monthly_rent=r))
    return out


def lifetimes(records):
    by = defaultdict(set)
    for r in records:
        by[r["url_key"]].add(r["crawl_date"])
    out = []
    for k, ds in by.items():
        ds = sorted(ds)
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        out.append(dict(url_key=k, first_seen=ds[0], last_seen=ds[-1], n_days=len(ds),
                        span_days=(ds[-1] - ds[0]).days + 1, max_gap_days=max(gaps) if gaps else 0))
    return out


def entities(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in records:
        a, b = find(("n", r["property_name"], r["location"])), find(("k", r["url_key"]))
        if a != b:
            parent[a] = b
    comp = defaultdict(lambda: {"nodes": set(), "keys": set()})
    for r in records:
        c = comp[find(("n", r["property_name"], r["location"]))]
        c["nodes"].add((r["property_name"], r["location"]))
        c["keys"].add(r["url_key"])
    out = []
    for c in comp.values():
        for n in c["nodes"]:
            out.append(dict(property_name=n[0], location=n[1], entity_key=min(c["keys"]),
                            n_nodes=len(c["nodes"]), n_listings=len(c["keys"])))
    return out
