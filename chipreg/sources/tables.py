"""Reading registry tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reads use the declared schemas, so Catalyst prunes columns and pushes
filters into the scan without a schema-inference pass.

Instead of a folder, jobs also take ``database:<name>``: the tables of a database
published by ``plans.database``, which stores pets and chips so that reports
join them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chipreg.sources import schemas


DATABASE = "database:"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one registry table from ``base_dir`` with its declared schema."""
    if base_dir.startswith(DATABASE):
        return spark.table(f"`{base_dir.removeprefix(DATABASE)}`.`{name}`")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).mascota``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads one registry table as a stream of its Parquet files.

    A table stored as a folder streams its files as they appear; a table
    stored as a single file streams from its parent folder filtered to that
    file name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
