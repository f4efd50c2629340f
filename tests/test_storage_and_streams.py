"""Written outputs read back, partition rewrites, and streams equal batches."""

import gzip
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomflow.plans import  publishing
from roomflow.schemas import RECORD_COLUMNS, RECORD_FIELDS
from roomflow.sources import storage as ST


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_published_shards_read_back(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = publishing.publish_listings(spark, root, str(tmp_path))
    path = os.path.join(str(tmp_path), "data/raw/heyanavi")
    back = ST.read_listings(spark, path)
    cols = ["crawl_date", "prefecture", "city", *RECORD_COLUMNS]
    assert _rows(back, cols) == _rows(out, cols)
    first = sorted(glob.glob(f"{path}/crawl_date=*/prefecture=*/city=*/*.json.gz"))[0]
    with gzip.open(first, "rt", encoding="utf-8") as fh:
        line = fh.readline()
    assert list(json.loads(line).keys()) == RECORD_COLUMNS
    assert "\\u" not in line


def test_archive_text_exact_and_partition_rewrite(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = publishing.write_page_archive(spark, root, str(tmp_path))
    stored = {r["capture_id"]: r["html"] for r in pq.read_table(f"{root}/captures.parquet").to_pylist()}
    back = ST.read_archive(spark, str(tmp_path))
    for r in back.select("capture_id", "html").collect():
        assert r.html == stored[r.capture_id]
    assert back.count() == out.count()
    parts = back.select("crawl_date", "prefecture", "city").distinct().collect()
    one = parts[0]
    subset = out.filter((F.col("crawl_date") == one.crawl_date) & (F.col("prefecture") == one.prefecture)
                        & (F.col("city") == one.city))
    ST.write_archive(subset.limit(1), str(tmp_path))
    again = ST.read_archive(spark, str(tmp_path))
    assert again.select("crawl_date", "prefecture", "city").distinct().count() == len(parts)


def _arrived(file, folder, i):
    """Put a file into the log's folder, as the i-th to arrive."""
    os.makedirs(f"{folder}/captures.parquet", exist_ok=True)
    os.rename(file, f"{folder}/captures.parquet/{i:03d}.parquet")
    os.utime(f"{folder}/captures.parquet/{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _split_log(spark, root, folder, n):
    caps = spark.read.parquet(f"{root}/captures.parquet").orderBy("ingest_ts").collect()
    size = (len(caps) + n - 1) // n
    schema = spark.read.parquet(f"{root}/captures.parquet").schema
    for i in range(n):
        chunk = caps[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part{i}")
        _arrived(glob.glob(f"{folder}/part{i}/*.parquet")[0], folder, i)


def test_rewritten_partitions_lose_records_that_are_gone(spark, tmp_path):
    places = [("2026-09-01", "007", "a b"), ("2026-09-01", "x", "y=z"), ("2026-09-02", "x", "y=z")]
    of = lambda some: spark.createDataFrame(some, "crawl_date string, prefecture string, city string").withColumn("crawl_date", F.to_date("crawl_date"))
    records = lambda some: of(some).select("*", *[F.lit("1").cast(t).alias(n) if n != "stations" else F.array().cast(t).alias(n) for n, t in RECORD_FIELDS])
    held = lambda: sorted((str(r.crawl_date), r.prefecture, r.city) for r in ST.read_listings(spark, path).collect())
    path = str(tmp_path / "out")
    ST.write_listings(records(places), path, of(places))
    assert held() == sorted(places)
    ST.write_listings(records(places[2:]), path, of(places[1:]))
    assert held() == sorted([places[0], places[2]])  # the second lost its record, the first was not rebuilt
    ST.write_listings(records(places[1:2]), path, of(places))
    assert held() == [places[1]]


def _log_folder(spark, root, folder):
    """A folder with the side tables that the keyed streams read next to the log."""
    os.makedirs(folder)
    for name in ("locations", "shard_lines"):
        spark.read.parquet(f"{root}/{name}.parquet").coalesce(1).write.parquet(f"{folder}-{name}")
        os.rename(glob.glob(f"{folder}-{name}/*.parquet")[0], f"{folder}/{name}.parquet")


def _late_empty_attempts(spark, root, log):
    """Made-up log: a page with listings, then twenty earlier empty attempts that arrive late.

    Returns a folder holding the same log as one table."""
    caps = spark.read.parquet(f"{root}/captures.parquet")
    good = caps.where("not is_probe").orderBy(F.length("html").desc_nulls_last(), "capture_id").limit(1)
    good = spark.createDataFrame(good.withColumn("fetch_seq", F.lit(100).cast(caps.schema["fetch_seq"].dataType)).collect(), caps.schema)
    late = good.crossJoin(spark.range(1, 21)).select(
        *[
            {
                "capture_id": (F.col("id") + 10**9),
                "fetch_seq": F.col("id"),
                "fetch_ts": F.col("fetch_ts") - F.expr("interval 1 hour") + F.make_dt_interval(secs=F.col("id")),
                "html": F.lit("<html></html>"),
            }.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in caps.schema
        ]
    )
    for i, rows in enumerate((good, late, good.unionAll(late))):
        rows.coalesce(1).write.parquet(f"{log}-rows{i}")
    for i in range(2):
        _arrived(glob.glob(f"{log}-rows{i}/*.parquet")[0], log, i)
    _log_folder(spark, root, f"{log}-whole")
    os.rename(glob.glob(f"{log}-rows2/*.parquet")[0], f"{log}-whole/captures.parquet")
    return f"{log}-whole"
