"""Where jobs write: output tables, quarantine tables and checkpoints.

All locations come from the Spark session, so on a cluster they resolve to
the shared storage the cluster is configured with:

* ``spark.chipreg.output.dir`` if set, else ``spark.sql.warehouse.dir``: root of the
  tables jobs write (new snapshots, appended batches, quarantine, audit log).
* ``spark.checkpoint.dir``: root of streaming checkpoints and of lineage cuts.
  When the session has none, ``<output root>/_checkpoints`` is registered as
  the checkpoint directory.

Writes are idempotent: a job writes under a run key derived from its inputs
and arguments, and a rerun overwrites that key instead of adding to it.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.sources.tables import is_dir

OUTPUT_DIR_CONF = "spark.chipreg.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_key(*parts: object) -> str:
    """Stable short key for a job's inputs and arguments."""
    blob = json.dumps([str(p) for p in parts], sort_keys=True).encode()
    return hashlib.sha1(blob).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """Output folder of one job run: ``<root>/chipreg/<job>/<run key>``."""
    return f"{output_root(spark)}/chipreg/{job}/{run_key(job, *key_parts)}"


def stream_checkpoint(spark: SparkSession, job: str, *key_parts: object) -> str:
    """Checkpoint of one streaming job run. It is keyed by the output root as
    well, because progress is only meaningful together with the sink it
    wrote to."""
    return f"{checkpoint_root(spark)}/chipreg/{job}/{run_key(job, output_root(spark), *key_parts)}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to ``path`` as Parquet, replacing a previous run's output,
    and returns the written table read back (which also cuts lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    return reader.parquet(path) if partition_by else reader.schema(df.schema).parquet(path)


def publish_folder(spark: SparkSession, home: str, folder: str) -> None:
    """Makes ``folder`` the published one of ``home``, by adding one row with the time.

    Readers see either the folder before or this one, whenever the run ends."""
    turn = spark.range(1).select(F.lit(folder).alias("carpeta"), F.current_timestamp().alias("desde"))
    turn.coalesce(1).write.mode("append").parquet(f"{home}/publicado")


def published_folder(spark: SparkSession, home: str) -> str | None:
    """The folder published last under ``home``; None if there is none."""
    if not is_dir(spark, f"{home}/publicado"):
        return None
    last = spark.read.schema("carpeta string, desde timestamp").parquet(f"{home}/publicado").agg(F.max_by("carpeta", "desde")).first()
    return last[0]


def append_batch(df: DataFrame, table_path: str, batch_id: str, column: str = "lote") -> None:
    """Appends ``df`` to a table as partition ``<column>=<batch_id>``.

    The partition is overwritten dynamically, so rerunning the same batch after
    a failure replaces its rows rather than appending them twice.
    """
    (df.withColumn(column, F.lit(batch_id))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(table_path))
