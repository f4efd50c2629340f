"""Shard-line validation against a plain-Python reading of the same lines."""

import hashlib
import json
import re
import datetime as dt

import pyarrow.parquet as pq
import pytest

from roomflow.plans import publishing
from roomflow.schemas import RECORD_COLUMNS

KEY = re.compile(r"data/raw/heyanavi/crawl_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/prefecture=([^/]*)/city=([^/]*)"
                 r"/page-([0-9]+)-part-0000\.jsonl\.gz")


def reason(key, line):
    m = KEY.fullmatch(key)
    if not m:
        return "bad_key"
    try:
        dt.date.fromisoformat(m.group(1))
    except ValueError:
        return "bad_key"
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    v = obj.get("schema_version")
    if isinstance(v, bool) or not isinstance(v, (int, float)) or v != 2:
        return "wrong_version"
    if any(obj.get(f) is None for f in RECORD_COLUMNS):
        return "missing_field"
    for f in RECORD_COLUMNS:
        x = obj[f]
        if f in ("schema_version", "listing_page"):
            ok = isinstance(x, int) and not isinstance(x, bool)
        elif f == "stations":
            ok = isinstance(x, list) and all(isinstance(s, str) for s in x)
        else:
            ok = isinstance(x, str)
        if not ok:
            return "bad_type"
    if hashlib.sha1(obj["url"].encode("utf-8")).hexdigest() != obj["url_key"]:
        return "url_key_mismatch"
    return None


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_validation_matches(spark, data_dir, sf, tmp_path):
    root = f"{data_dir}/{sf}"
    lines = pq.read_table(f"{root}/shard_lines.parquet").to_pylist()
    expected = {(r["object_key"], r["line_no"]): reason(r["object_key"], r["line"]) for r in lines}
    got_bad = {(r.object_key, r.line_no): r.reason for r in publishing.quarantined_shard_lines(spark, root).collect()}
    assert got_bad == {k: v for k, v in expected.items() if v is not None}
    good = publishing.read_published_listings(spark, root, str(tmp_path)).collect()
    assert {(r.object_key, r.line_no) for r in good} == {k for k, v in expected.items() if v is None}
    by_key = {(r["object_key"], r["line_no"]): r["line"] for r in lines}
    for r in good:
        obj = json.loads(by_key[(r.object_key, r.line_no)])
        for f in RECORD_COLUMNS:
            assert r[f] == obj[f]


# Lines invented for this test, each wrong in one way.
@pytest.mark.parametrize("change, key_end, expected", [
    ({}, "", None),
    ({}, "\n", "bad_key"),
    ({"stations": ["a", None]}, "", "bad_type"),
    ({"stations": [None]}, "", "bad_type"),
    ({"stations": []}, "", None),
    ({"listing_page": 3_000_000_000}, "", "bad_type"),
])
def test_single_faults(spark, change, key_end, expected):
    from roomflow.sources import shards

    record = {c: "x" for c in RECORD_COLUMNS} | {"schema_version": 2, "listing_page": 1, "stations": ["a"], "url": "u"}
    record["url_key"] = hashlib.sha1(b"u").hexdigest()
    key = "data/raw/heyanavi/crawl_date=2025-01-02/prefecture=p/city=c/page-000001-part-0000.jsonl.gz" + key_end
    lines = spark.createDataFrame([(key, 1, json.dumps(record | change))], "object_key string, line_no int, line string")
    checked = shards.validate_lines(lines)
    assert checked.first().reason == expected
    assert shards.published_records(checked).count() == (expected is None)
