"""The capture chain against a brute-force, single-process computation."""

import datetime as dt

import pytest

import brute as B
from roomflow.plans import audit, planning, publishing


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _same(df, expected):
    cols = [c for c in sorted(expected[0].keys()) if c in df.columns] if expected else sorted(df.columns)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(r[c]) for c in cols) for r in expected), key=repr)
    assert got == exp


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    caps = B.unique_captures(root)
    log = B.attempt_log(caps)
    outs = B.page_outcomes(log)
    front = B.frontier(root, caps)
    return root, caps, log, outs, front


def test_attempt_log(spark, case):
    root, caps, log, *_ = case
    _same(audit.attempt_log(spark, root), log)


def test_page_outcomes(spark, case):
    root, caps, log, outs, _ = case
    _same(audit.page_outcomes(spark, root), outs)


def test_latest_captures(spark, case):
    root, caps, log, *_ = case
    _same(audit.latest_captures(spark, root), B.latest_captures(log))


def test_frontier(spark, case):
    root, caps, log, outs, front = case
    _same(planning.plan_crawl_frontier(spark, root), front)


def test_progress_and_worklist(spark, case):
    root, caps, log, outs, front = case
    _same(planning.crawl_progress(spark, root), B.crawl_progress(caps, front, outs))
    _same(planning.refetch_worklist(spark, root), B.refetch_worklist(caps, front, outs))


def test_publish_listings(spark, case, tmp_path):
    root, caps, log, *_ = case
    out = publishing.publish_listings(spark, root, str(tmp_path))
    expected = B.publish_listings(caps, log)
    _same(out, expected)
