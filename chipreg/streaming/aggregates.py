"""Running stream aggregates: hourly intake arrivals, hourly attempt
failures, and per-chip editing sessions of the change feed.

No watermark is used: late rows always count in the window of their own
timestamp and are never dropped. Copies of a row are removed by streaming
deduplication before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.sources import schemas as S
from chipreg.sources.tables import stream_table
from chipreg.sources.warehouse import job_dir
from chipreg.streaming.runner import run_until_caught_up


def _complete_to(path: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return sink


def intake_arrivals_hourly(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct intake rows arriving per table and whole UTC hour, kept as a
    running aggregate over both intake streams."""
    def keyed(name: str) -> DataFrame:
        return stream_table(spark, base_dir, name, max_files_per_trigger).select(
            F.lit(name).alias("tabla"), "fila", "recibido_en")

    arrivals = keyed("chip_intake").unionByName(keyed("pet_intake"))
    counts = (arrivals.dropDuplicates(["tabla", "fila"])
              .groupBy("tabla", F.window("recibido_en", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("filas"))
              .select("tabla", F.col("w.start").alias("ventana_inicio"), "filas"))
    path = f"{job_dir(spark, 'intake_arrivals_hourly', base_dir)}/conteo"
    run_until_caught_up(counts, spark, "intake_arrivals_hourly", (base_dir,), _complete_to(path),
                        output_mode="complete")
    return spark.read.parquet(path)


INTAKE_ARRIVALS_HOURLY_SQL = """
SELECT tabla, ventana_inicio, count(*) AS filas FROM (
  SELECT DISTINCT 'chip_intake' AS tabla, fila, to_timestamp(floor(epoch(recibido_en) / 3600) * 3600) AS ventana_inicio
  FROM chip_intake
  UNION ALL
  SELECT DISTINCT 'pet_intake', fila, to_timestamp(floor(epoch(recibido_en) / 3600) * 3600)
  FROM pet_intake
) GROUP BY ALL
"""


def attempt_failures_hourly(spark: SparkSession, base_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts and lock failures per label and whole UTC hour of start,
    kept as a running aggregate of the attempts stream."""
    attempts = stream_table(spark, base_dir, "chip_attempts", max_files_per_trigger)
    failed = F.col("error_code").isin(S.ERR_DEADLOCK, S.ERR_LOCK_WAIT)
    counts = (attempts.dropDuplicates(["id"])
              .groupBy(F.window("inicio", "1 hour").alias("w"), "etiqueta")
              .agg(F.count(F.lit(1)).alias("intentos"),
                   F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("fallos"))
              .select(F.col("w.start").alias("ventana_inicio"), "etiqueta", "intentos", "fallos"))
    path = f"{job_dir(spark, 'attempt_failures_hourly', base_dir)}/conteo"
    run_until_caught_up(counts, spark, "attempt_failures_hourly", (base_dir,), _complete_to(path),
                        output_mode="complete")
    return spark.read.parquet(path)


ATTEMPT_FAILURES_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(inicio) / 3600) * 3600) AS ventana_inicio, etiqueta, count(*) AS intentos,
       count(*) FILTER (WHERE error_code IN (1213, 1205)) AS fallos
FROM (SELECT DISTINCT * FROM chip_attempts) GROUP BY ALL
"""


SESSION_GAP_SECONDS = 600


def sessionize(changes: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Editing sessions per chip: changes less than the gap apart share a
    session; the session ends one gap after its last change.

    Session windows also merge changes exactly one gap apart. Timestamps count
    microseconds, so windows shorter by one keep those apart. The windows are
    merged row by row in time order; no task holds a chip's changes at once.
    """
    feed = changes.dropDuplicates(["change_id"]).select("microchip_id", "cambiado_en")
    window = F.session_window("cambiado_en", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return (feed.groupBy("microchip_id", window.alias("s"))
            .agg(F.count(F.lit(1)).alias("cambios"))
            .select("microchip_id", F.col("s.start").alias("sesion_inicio"),
                    (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("sesion_fin"), "cambios"))


def change_sessions_per_chip(spark: SparkSession, base_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Editing sessions of each chip, maintained as the change feed streams.

    Spark keeps the sessions as state, so a late change joins (or merges) the
    sessions it falls in without a look at earlier changes."""
    feed = stream_table(spark, base_dir, "chip_changes", max_files_per_trigger)
    path = f"{job_dir(spark, 'change_sessions_per_chip', base_dir)}/sesiones"
    run_until_caught_up(sessionize(feed), spark, "change_sessions_per_chip", (base_dir,), _complete_to(path),
                        output_mode="complete")
    return spark.read.schema(sessionize(spark.createDataFrame([], S.CHIP_CHANGES)).schema).parquet(path)


CHANGE_SESSIONS_PER_CHIP_SQL = """
WITH c AS (SELECT DISTINCT microchip_id, change_id, cambiado_en FROM chip_changes),
g AS (
  SELECT *, CASE WHEN lag(cambiado_en) OVER w IS NULL
                   OR cambiado_en - lag(cambiado_en) OVER w >= INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS nueva
  FROM c WINDOW w AS (PARTITION BY microchip_id ORDER BY cambiado_en, change_id)
),
s AS (
  SELECT *, sum(nueva) OVER (PARTITION BY microchip_id ORDER BY cambiado_en, change_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT microchip_id, min(cambiado_en) AS sesion_inicio,
       max(cambiado_en) + INTERVAL 10 MINUTE AS sesion_fin, count(*) AS cambios
FROM s GROUP BY microchip_id, sid
"""
