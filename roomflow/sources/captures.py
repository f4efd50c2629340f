"""The capture log: one row per logged fetch.

The log is written at least once, so a fetch can appear as several identical
rows.  Page bodies are by far the widest column, so copies are removed
without shuffling them: only (capture_id, position) pairs are shuffled to find
the extra copies, and the page rows are then filtered against that small set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow import schemas
from roomflow.operators.joins import anti_join_small
from roomflow.sources.tables import LOC_FILE, LOC_ROW

CAPTURE_COLUMNS = [f.name for f in schemas.CAPTURES.fields]
KEY_COLUMNS = [c for c in CAPTURE_COLUMNS if c != "html"]

# Pages that one task parses after a table was spread, unless that makes too many tasks.
ROWS_PER_TASK = 2_000
MOST_TASKS = 10_000


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over the cluster's cores before page parsing.

    Parsing is CPU-bound, and one row group of a file is read by one task
    however many splits the file has.  So the rows of each split are counted
    (from the files' metadata), and where the fullest holds more than one and a
    half times a core's share, the table is redistributed (round robin).  A table that is
    spread well keeps its scan partitioning and is never shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    rows, fullest = splits.agg(F.sum("count"), F.max("count")).first()
    if rows and 2 * fullest * cores > 3 * rows:
        return df.repartition(max(cores, min(rows // ROWS_PER_TASK, MOST_TASKS)))
    return df


def has_locator(captures: DataFrame) -> bool:
    return LOC_FILE in captures.columns and LOC_ROW in captures.columns


def extra_copies(captures: DataFrame) -> DataFrame:
    """Positions of every copy of a fetch but its first (by position)."""
    w = Window.partitionBy("capture_id").orderBy(LOC_FILE, LOC_ROW)
    return (
        captures.select("capture_id", LOC_FILE, LOC_ROW)
        .withColumn("_copy", F.row_number().over(w))
        .filter(F.col("_copy") > 1)
        .select(LOC_FILE, LOC_ROW)
    )


def unique_captures(captures: DataFrame) -> DataFrame:
    """One row per capture_id with all capture columns (page bodies kept)."""
    if has_locator(captures):
        kept = anti_join_small(captures, extra_copies(captures), [LOC_FILE, LOC_ROW])
        return kept.drop(LOC_FILE, LOC_ROW)
    return captures.dropDuplicates(["capture_id"])


def capture_keys(captures: DataFrame) -> DataFrame:
    """One row per capture_id without the page body (cheap to shuffle)."""
    return captures.select(*KEY_COLUMNS).dropDuplicates(["capture_id"])


def copy_counts(captures: DataFrame) -> DataFrame:
    """Rows per capture_id."""
    return captures.groupBy("capture_id").agg(F.count(F.lit(1)).cast("int").alias("n_copies"))
