"""The daily cycle reruns to the same outputs; backfill keeps published partitions."""

import glob
import os

import pyarrow.parquet as pq

from roomflow.operators import extract as X
from roomflow.plans import cycle, planning, publishing
from roomflow.sources import storage as ST


def _files(path):
    out = {}
    for f in glob.glob(f"{path}/**/*.parquet", recursive=True):
        rel = os.path.relpath(os.path.dirname(f), path)
        out.setdefault(rel, set()).update(map(tuple, pq.read_table(f).to_pandas().astype(str).values.tolist()))
    return out


def test_daily_cycle_rerun_is_stable(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "cycle")
    first = sorted(map(tuple, cycle.daily_crawl_cycle(spark, root, out).collect()))
    before = {name: _files(f"{out}/{name}") for name in ("frontier", "manifest", "worklist", "archive", "report")}
    second_rows = cycle.daily_crawl_cycle(spark, root, out).collect()
    second = sorted(map(tuple, second_rows))
    after = {name: _files(f"{out}/{name}") for name in ("frontier", "manifest", "worklist", "archive", "report")}
    assert first == second
    assert before == after
    report = {(r.crawl_date, r.prefecture, r.city): r for r in second_rows}
    work = planning.resume_interrupted_runs(spark, root, str(tmp_path / "resume"))
    open_pages = {}
    for w in work.collect():
        key = (w.crawl_date, w.prefecture, w.city)
        open_pages[key] = open_pages.get(key, 0) + 1
    assert {k: r.pages_open for k, r in report.items() if r.pages_open} == open_pages


def test_daily_cycle_parses_pages_once(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(X, "parse_structure", None)
    calls = []
    parse = X.parse_pages
    monkeypatch.setattr(X, "parse_pages", lambda *a: calls.append(1) or parse(*a))
    assert cycle.daily_crawl_cycle(spark, f"{data_dir}/sf0.001", str(tmp_path / "once")).count() > 0
    assert len(calls) == 1


def test_backfill_leaves_published_partitions(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "backfill")
    rows = publishing.backfill_published_from_archive(spark, root, out)
    parts = rows.select("crawl_date", "prefecture", "city").distinct().collect()
    assert parts
    # Running again finds every partition already published and writes nothing.
    files = lambda: sorted(glob.glob(f"{out}/**/*.json.gz", recursive=True))
    before = files()
    again = publishing.backfill_published_from_archive(spark, root, out)
    assert again.count() == rows.count() and files() == before
    back = ST.read_listings(spark, os.path.join(out, "data/raw/heyanavi"))
    assert back.count() == rows.count()
