import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    from roomflow.session import ensure_conf

    s = (
        SparkSession.builder.master("local[*]")
        .appName("roomflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    ensure_conf(s)
    yield s


@pytest.fixture(autouse=True, scope="module")
def _release_cached_tables(spark):
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def data_dir():
    # The folder holding sf0.001, sf0.01 and sf0.1 (and odd) comes from the environment.
    return os.environ["TEST_DATA_DIR"]
