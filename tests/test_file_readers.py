"""Readers of on-disk layouts: gzip page files and JSON-lines shards."""

import gzip
import os

from roomflow.sources import archive as AR
from roomflow.sources import shards as SH
from roomflow.sources import tables as T


def test_archive_files_and_shard_files(spark, tmp_path):
    root = tmp_path / "bucket"
    # Invented pages and records, laid out as the crawl publishes them.
    page_dir = root / "data/raw/heyanavi/crawl_date=2025-01-02/prefecture=pa/city=ca/html"
    page_dir.mkdir(parents=True)
    with gzip.open(page_dir / "page-000002.html.gz", "wt", encoding="utf-8") as fh:
        fh.write("<html><title>t</title>\n</html>")
    shard = root / "data/raw/heyanavi/crawl_date=2025-01-02/prefecture=pa/city=ca/page-000002-part-0000.jsonl.gz"
    with gzip.open(shard, "wt", encoding="utf-8") as fh:
        fh.write('{"a": 1}\n{"b": 2}\n\n')
    pages = T.read_archive_files(spark, str(root))
    row = AR.read_capture_archive(pages).collect()[0]
    assert (row.prefecture, row.city, row.listing_page) == ("pa", "ca", 2)
    assert row.html == "<html><title>t</title>\n</html>"
    lines = T.read_shard_files(spark, str(root)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, '{"a": 1}'), (2, '{"b": 2}'), (3, "")]
    assert lines[0].object_key.endswith("page-000002-part-0000.jsonl.gz")
    reasons = {r.line_no: r.reason for r in SH.validate_lines(T.read_shard_files(spark, str(root))).collect()}
    assert reasons == {1: "wrong_version", 2: "wrong_version", 3: "blank"}
    seeds = T.seed_locations(spark, [("miyagi", "sendai")]).collect()
    assert (seeds[0].prefecture, seeds[0].city) == ("miyagi", "sendai")
