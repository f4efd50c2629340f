"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.session import scratch_path


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: rows (node, component).

    Alternating stars: every node passes the smallest node it knows to its
    larger neighbours (large star), then to its smaller ones (small star),
    until the links form stars around each component's smallest node.  That
    takes about log(n) rounds, also along chains.  Each round is a few
    shuffles of two columns and is written to the shared checkpoint folder.
    """
    spark = links.sparkSession
    base = scratch_path(spark, "components")
    low, high = F.least(a, b), F.greatest(a, b)
    edges = links.select(high.alias("u"), low.alias("v")).where("u != v")
    seen, step = None, 0
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.select("u", F.col("m").alias("v")).unionAll(joined.select(F.col("v").alias("u"), F.col("m").alias("v")))
        path = os.path.join(base, str(step))
        small.where("u != v").distinct().write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
