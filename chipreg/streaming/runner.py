"""Running a registry stream to completion over the data available now.

Every streaming job keeps its progress in a checkpoint under the session's
checkpoint root (``spark.checkpoint.dir``), keyed by the job and its inputs,
so a restart after a stop resumes where it left off. Sinks are idempotent per
micro-batch: each batch writes its own partition (``lote=<batch id>``) with
dynamic overwrite, so a batch replayed after a failure replaces its rows
instead of adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.sources.tables import is_dir
from chipreg.sources.warehouse import stream_checkpoint

BATCH_COLUMN = "lote"


def run_until_caught_up(stream: DataFrame, spark: SparkSession, job: str, key_parts: tuple,
                        sink: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Processes every row available now through ``sink`` (foreachBatch) and
    waits for the query to finish; failures re-raise."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", stream_checkpoint(spark, job, *key_parts))
             .trigger(availableNow=True)
             .foreachBatch(sink)
             .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    """Writes one micro-batch's rows as partition ``lote=<batch_id>``."""
    parts = [*(extra_partitions or []), BATCH_COLUMN]
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*parts).parquet(path))


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if it is missing or no row was ever written."""
    if not is_dir(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_batches(spark: SparkSession, path: str, only: int | None = None) -> DataFrame | None:
    """Rows written by all micro-batches, or by one; None when nothing has been written.

    One micro-batch is read from its own folder, however many there are."""
    return read_if_any(spark, path if only is None else f"{path}/{BATCH_COLUMN}={only}")
