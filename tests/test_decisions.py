"""Retry and page-count decisions on small built histories."""

import datetime as dt

import pytest

from roomflow.operators import attempts as A
from roomflow.operators import extract as X
from roomflow.functions import markup as M

D = dt.date(2025, 1, 2)
FACT_SCHEMA = ("capture_id long, run_id long, crawl_date date, prefecture string, city string, "
               "listing_page int, fetch_seq long, n_records int, page_class string")


def history(spark, classes):
    rows = [(i, 7, D, "p", "c", 1, i, 3 if k == "ok" else 0,
             {"ok": "ok", "block": "soft_block", "empty": "empty"}[k]) for i, k in enumerate(classes, 1)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


CASES = [
    (["ok"], "written", 1, None),
    (["block"], "pending", 1, 3.6),
    (["block", "block", "ok"], "written", 3, None),
    (["empty"] * 19, "pending", 19, 95.844),
    (["empty"] * 20, "gave_up", 20, None),
    (["block"] * 19 + ["empty"], "gave_up", 20, None),
    (["empty"] * 19 + ["block", "empty"], "gave_up", 21, None),
    (["block"] * 25, "pending", 25, 286.189),
    (["block"] * 25 + ["ok"], "written", 26, None),
    (["empty"] * 20 + ["ok"], "gave_up", 20, None),
]


@pytest.mark.parametrize("classes,outcome,at,delay", CASES)
def test_attempt_histories(spark, classes, outcome, at, delay):
    log = A.attempt_log(history(spark, classes))
    o = A.page_outcomes(log).collect()[0]
    assert (o.outcome, o.last_attempt) == (outcome, at)
    assert log.count() == at
    if delay is not None:
        back = A.backoff_by_run(log).collect()[0]
        assert back.max_delay_s == pytest.approx(delay, abs=1e-3)


def test_twenty_empty_attempts_back_off_557s(spark):
    back = A.backoff_by_run(A.attempt_log(history(spark, ["empty"] * 20))).collect()[0]
    assert back.n_retries == 19
    assert back.backoff_s == pytest.approx(557.06, abs=0.01)


PAGERS = [
    ("<li>1</li><li> 3 </li>", 3),
    ("<li>１２</li>", 12),
    ("<li>0</li>", 0),
    ("<li>1</li>", 1),
    ("<li><a>次へ</a></li>", 1),
    ("", 1),
]


@pytest.mark.parametrize("items,count", PAGERS)
def test_page_counts(spark, items, count):
    html = f'<html><body><ol class="pagination-parts">{items}</ol></body></html>'
    df = spark.createDataFrame([(html,), (None,)], "h string")
    got = [r.n for r in df.select(X.pager_count(M.clean_page(df.h)).alias("n")).collect()]
    assert got == [count, 1]
