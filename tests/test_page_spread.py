"""Page parsing is shared by all cores."""

import pages as PG
from pyspark.sql import functions as F

from roomflow.sources.captures import spread


def _fullest(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_one_row_group_in_many_splits_is_spread(spark, tmp_path):
    path = str(tmp_path / "one-group")
    spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("html")).coalesce(1).write.parquet(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        df = spark.read.parquet(path)
        assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert _fullest(df) == 40_000
        even = spread(df)
        assert _fullest(even) <= 2 * 40_000 / spark.sparkContext.defaultParallelism
        assert even.distinct().count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_well_spread_table_is_not_shuffled(spark):
    df = spark.range(0, 1_000, 1, spark.sparkContext.defaultParallelism)
    assert spread(df) is df
