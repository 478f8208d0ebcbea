import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from chipreg.sources import schemas


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chipreg-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.chipreg.output.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def make_tables(spark, scratch):
    """Writes small tables (name -> list of row tuples) into a new folder as
    ``<name>.parquet``; tables not given are written empty."""
    counter = {"n": 0}

    def build(**rows):
        counter["n"] += 1
        folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
        for name, schema in schemas.TABLES.items():
            data = rows.get(name, [])
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return build
