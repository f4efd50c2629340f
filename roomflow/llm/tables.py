"""Reading the corpus tables, keeping intermediate ones in the cluster's shared
folder, and handing code and values to Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

import roomflow
from roomflow.session import scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from the written rows: nothing is computed twice,
    and a lost executor costs no more than its running tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value`` for use in Python workers, which get this package too:
    a session may have been started without it on the workers' path."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(roomflow.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="roomflow-")) / "roomflow.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for source in package.rglob("*.py"):
                z.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)
    return context.broadcast(value)
