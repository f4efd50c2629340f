"""Writers of the published datasets: listing shards and the page archive.

Both layouts are partitioned by crawl date, prefecture and city.  Rows are
rebalanced on those columns before writing, so each directory gets few
files while adaptive execution splits a very large place over several
tasks.  Writes use
dynamic partition overwrite: a job rebuilds every partition it touches from
all of that partition's inputs and leaves every other partition in place.
A failed write fails the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roomflow.schemas import LOCATION_KEY, RECORD, RECORD_COLUMNS


def write_listings(records: DataFrame, path: str, rebuilt: DataFrame | None = None) -> None:
    """Write records as gzip UTF-8 JSON lines, 18 fields in published order,
    non-ASCII text unescaped, one directory per crawl date, prefecture, city.

    ``rebuilt`` has the places and dates that ``records`` were made from.  Those
    that hold earlier records but have none now are left with a blank line,
    which is no record to any reader of JSON lines.
    """
    emptied = None
    if rebuilt is not None:
        gone = written_partitions(records.sparkSession, path).join(records.select(*LOCATION_KEY).distinct(), LOCATION_KEY, "left_anti")
        # Brought to the driver, a row for each emptied folder, since the folders change below.
        emptied = gone.join(rebuilt.select(*LOCATION_KEY).distinct(), LOCATION_KEY, "left_semi").toArrow()
    (
        records.select(*LOCATION_KEY, *RECORD_COLUMNS)
        .hint("rebalance", *LOCATION_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*LOCATION_KEY)
        .json(path)
    )
    if emptied:
        blank = records.sparkSession.createDataFrame(emptied).withColumn("value", F.lit(""))
        blank.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip").partitionBy(*LOCATION_KEY).text(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing dataset written by :func:`write_listings`."""
    schema = RECORD.add("crawl_date", "date").add("prefecture", "string").add("city", "string")
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.json.gz")
        .option("basePath", path)
        .json(path)
    )


def written_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Places and dates (crawl_date, prefecture, city) with records under ``path``, from its file names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], "crawl_date date, prefecture string, city string")
    files = "path string, modificationTime timestamp, length long, content binary"
    found = spark.read.format("binaryFile").schema(f"{files}, crawl_date date, prefecture string, city string")
    return found.option("pathGlobFilter", "*.json.gz").load(path).select(*LOCATION_KEY).distinct()


def write_archive(pages: DataFrame, path: str) -> None:
    """Write archived pages as Parquet (page text stored exactly), one
    directory per crawl date, prefecture and city."""
    (
        pages.hint("rebalance", *LOCATION_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LOCATION_KEY)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table partitioned by place and date; place names stay text, also all-digit ones."""
    reader = spark.read.option("basePath", path)
    names = {"prefecture", "city"}
    fields = [StructField(f.name, StringType()) if f.name in names else f for f in reader.parquet(path).schema]
    return reader.schema(StructType(fields)).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table (Parquet), replacing what was at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def persist_and_write(df: DataFrame, writer) -> DataFrame:
    """Persist ``df``, hand it to ``writer`` and return it for further use,
    so the rows written and the rows returned are computed once.  The copy
    is kept on the executors' disks, not in their memory, so a session that
    runs many jobs does not fill its heap; ``unpersist`` releases it."""
    kept = df.persist(StorageLevel.DISK_ONLY)
    writer(kept)
    return kept
