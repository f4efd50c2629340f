"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow import schemas

# Physical position of a row: hash of its file's path and its index in the
# file.  Identical copies of one logged fetch differ only here.
LOC_FILE = "_loc_file"
LOC_ROW = "_loc_row"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def read_captures(spark: SparkSession, root: str, name: str = "captures") -> DataFrame:
    """The capture log (or its next file, ``captures_next``), each row tagged with its physical position so that
    copies of one fetch can be told apart without moving page bodies."""
    df = read_table(spark, root, name)
    return df.withColumn(LOC_FILE, F.xxhash64(F.col("_metadata.file_path"))).withColumn(
        LOC_ROW, F.col("_metadata.row_index")
    )


def read_archive_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_pages")


def read_shard_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shard_lines")


def seed_locations(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """A seed list built from (prefecture, city) pairs, for a crawl set up in
    code rather than kept as a table."""
    return spark.createDataFrame([(p, c, None) for p, c in rows], schemas.LOCATIONS)


def _files_under(spark: SparkSession, root: str, name_glob: str, wholetext: bool) -> DataFrame:
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .text(root, wholetext=wholetext)
    )


def read_archive_files(spark: SparkSession, root: str, name_glob: str = "*.html.gz") -> DataFrame:
    """An archive kept as one gzip file per page (the object store layout),
    in the form of ``archive_pages``: object key relative to ``root``,
    modification time and the whole decoded text of each file."""
    base = root.rstrip("/") + "/"
    df = _files_under(spark, root, name_glob, wholetext=True)
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_replace(path, r"^.*?" + _escape(base.split("://")[-1]), "").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.col("value").alias("html"),
    )


def read_shard_files(spark: SparkSession, root: str, name_glob: str = "page-*-part-*.jsonl.gz") -> DataFrame:
    """Listing shards kept as gzip JSON-lines files, in the form of
    ``shard_lines``: object key, 1-based line number and line text.

    A gzip file is read whole by one task, in order, so the row order of
    the file's task gives the line numbers."""
    base = root.rstrip("/") + "/"
    df = _files_under(spark, root, name_glob, wholetext=False).select(
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("_path").orderBy("_order")
    return df.select(
        F.regexp_replace("_path", r"^.*?" + _escape(base.split("://")[-1]), "").alias("object_key"),
        F.row_number().over(w).cast("int").alias("line_no"),
        "line",
    )


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
