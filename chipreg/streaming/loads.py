"""Continuous versions of the intake loads, the audit log and the change
feed merge.

* Intake loads validate each micro-batch with the batch load's rules. "Earlier"
  means earlier arrival (``recibido_en``, then ``fila``): a key clashing with
  the registry or with a row accepted by an earlier batch (or earlier in the
  same batch) is rejected, and new ids continue from the highest id so far in
  arrival order. Spark's streaming deduplication keeps the ``fila``s seen and the
  keys claimed as state, so no micro-batch reads what earlier ones wrote.
* The audit log writes two rows per distinct attempt; the log id is derived
  from the attempt id (``2 * attempt_id + seq - 1``), unique without state.
* The change feed keeps the winning change per chip and column; since the
  winner is a maximum, merging in any arrival order gives the same snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold
from chipreg.operators.numbering import dense_number
from chipreg.operators.registry import distinct_rows
from chipreg.plans.attempts import LOG_COLUMNS, log_events
from chipreg.plans.changes import CHANGE_COLUMNS, checked_changes, latest_values
from chipreg.plans.intake import (
    CHIP_COLUMNS, PET_COLUMNS, chip_row_rules, clash_rows, passes, pet_row_rules, registry_table_path, split_chip_batch,
    split_pet_batch,
)
from chipreg.sources.tables import Tables, stream_table
from chipreg.sources.warehouse import checkpoint_root, job_dir, run_key, write_table
from chipreg.streaming.runner import BATCH_COLUMN, read_batches, run_until_caught_up, write_batch

ARRIVAL = ["recibido_en", "fila"]


def _with_new_keys(stream: DataFrame, key: Column, valid: Column) -> DataFrame:
    """The stream's rows, each ``fila`` once, and below them one row for each key that
    no earlier micro-batch has claimed: it holds the key as ``_nueva`` and nothing else.

    Valid rows with a key claim it. Spark's deduplication keeps the keys as its state."""
    claimed = stream.where(valid).select(key.alias("_nueva")).where("_nueva is not null").dropDuplicates(["_nueva"])
    return stream.dropDuplicates(["fila"]).unionByName(claimed, allowMissingColumns=True)


def _intake_stream(spark: SparkSession, base_dir: str, job: str, table: str, source: str, columns: list[str],
                   key: Column, key_name: str, valid: Column, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                   as_of: dt.date, max_files_per_trigger: int | None) -> DataFrame:
    """Runs one intake stream. Valid rows claim their ``key``; ``split`` checks one
    micro-batch against the registry and returns accepted and rejected rows."""
    root = job_dir(spark, job, base_dir, as_of)
    checked_path, accepted_path, last_id_path = f"{root}/checked", f"{root}/accepted", f"{root}/last_id"
    registry_path = registry_table_path(spark, base_dir, table, f"{job}-{run_key(as_of)}")
    target = getattr(Tables(spark, base_dir), table)
    registry_max = target.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Written once: each step below reads this micro-batch several times.
        write_batch(batch, checked_path, batch_id)
        checked = read_batches(spark, checked_path, only=batch_id)
        if checked is None:
            return
        new_keys = checked.select(F.col("_nueva").alias("_key")).where("_key is not null")
        rows = checked.where("fila is not null").drop("_nueva").withColumn("_arrival", F.struct(*ARRIVAL))
        fresh, rejected = split(rows)
        keyed = fresh.withColumn("_key", key).where("_key is not null")
        accepted = fresh.where(key.isNull()).unionByName(keyed.join(new_keys, "_key", "left_semi").drop("_key"))
        rejected = rejected.unionByName(clash_rows(keyed.join(new_keys, "_key", "left_anti"), key_name, "batch"))
        before = read_batches(spark, last_id_path, only=batch_id - 1)
        last = registry_max if before is None else before.first()["id"]
        numbered = dense_number(accepted.drop("_arrival"), ARRIVAL, "id", start=last + 1)
        write_batch(rejected.join(rows.drop("_arrival"), "fila"), f"{root}/quarantine", batch_id)
        write_batch(numbered.select("fila", "id", *columns, "recibido_en"), accepted_path, batch_id)
        written = read_batches(spark, accepted_path, only=batch_id)
        if written is not None:
            write_batch(written.select("id", *columns), registry_path, batch_id)
            last = written.agg(F.greatest(F.max("id"), F.lit(last))).first()[0]
        write_batch(spark.range(1).select(F.lit(last).alias("id")), last_id_path, batch_id)

    stream = stream_table(spark, base_dir, source, max_files_per_trigger)
    run_until_caught_up(_with_new_keys(stream, key, valid), spark, job, (base_dir, as_of), sink)
    done = read_batches(spark, accepted_path)
    if done is None:
        return spark.createDataFrame([], target.schema).select(
            F.lit(None).cast("long").alias("fila"), "id", *columns).limit(0)
    return done.select("fila", "id", *columns)


def chip_intake_stream_load(spark: SparkSession, base_dir: str,
                            as_of: dt.date | str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Validates and appends chip intake rows as they arrive; returns every
    accepted row with its id. Rejected rows go to the quarantine table."""
    as_of = as_date(as_of)
    chips = Tables(spark, base_dir).microchip

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_chip_batch(rows, chips, as_of, order_col="_arrival")

    return _intake_stream(spark, base_dir, "chip_intake_stream_load", "microchip", "chip_intake", CHIP_COLUMNS, fold("codigo"),
                          "codigo", passes(chip_row_rules(as_of)), split, as_of, max_files_per_trigger)


CHIP_INTAKE_STREAM_LOAD_SQL = """
WITH b AS (SELECT DISTINCT * FROM chip_intake),
ok AS (
  SELECT *, lower(strip_accents(rtrim(codigo, ' '))) AS k FROM b
  WHERE codigo IS NOT NULL AND eliminado IS NOT NULL AND eliminado IN (0, 1)
    AND length(codigo) <= 25 AND coalesce(length(veterinaria), 0) <= 120
    AND coalesce(length(observaciones), 0) <= 255
    AND (fecha_implantacion IS NULL OR fecha_implantacion <= DATE '2026-12-31')
),
fresh AS (
  SELECT * FROM ok WHERE k NOT IN (SELECT lower(strip_accents(rtrim(codigo, ' '))) FROM microchip)
),
acc AS (
  SELECT * FROM fresh f WHERE (recibido_en, fila) = (
    SELECT min((recibido_en, fila)) FROM fresh g WHERE g.k = f.k)
)
SELECT fila, (SELECT max(id) FROM microchip) + row_number() OVER (ORDER BY recibido_en, fila) AS id,
       eliminado, codigo, fecha_implantacion, veterinaria, observaciones
FROM acc
"""


def pet_intake_stream_load(spark: SparkSession, base_dir: str,
                           as_of: dt.date | str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Validates and appends pet intake rows as they arrive; returns every
    accepted row with its id. Text is stored as given."""
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_pet_batch(rows, t.mascota, t.microchip, as_of, order_col="_arrival")

    return _intake_stream(spark, base_dir, "pet_intake_stream_load", "mascota", "pet_intake", PET_COLUMNS, F.col("microchip_id"),
                          "microchip_id", passes(pet_row_rules(as_of)), split, as_of, max_files_per_trigger)


PET_INTAKE_STREAM_LOAD_SQL = """
WITH b AS (SELECT DISTINCT * FROM pet_intake),
ok AS (
  SELECT * FROM b
  WHERE nombre IS NOT NULL AND especie IS NOT NULL AND duenio IS NOT NULL
    AND eliminado IS NOT NULL
    AND length(nombre) <= 60 AND length(especie) <= 30 AND coalesce(length(raza), 0) <= 60
    AND length(duenio) <= 120
    AND (fecha_nacimiento IS NULL OR fecha_nacimiento <= DATE '2026-12-31')
    AND (microchip_id IS NULL OR microchip_id IN (SELECT id FROM microchip))
),
fresh AS (
  SELECT * FROM ok WHERE microchip_id IS NULL OR microchip_id NOT IN (
    SELECT microchip_id FROM mascota WHERE microchip_id IS NOT NULL)
),
acc AS (
  SELECT * FROM fresh f WHERE microchip_id IS NULL
     OR (recibido_en, fila) = (SELECT min((recibido_en, fila)) FROM fresh g
                               WHERE g.microchip_id = f.microchip_id)
)
SELECT fila, (SELECT max(id) FROM mascota) + row_number() OVER (ORDER BY recibido_en, fila) AS id,
       eliminado, nombre, especie, raza, fecha_nacimiento, duenio, microchip_id
FROM acc
"""


def attempt_stream_audit_log(spark: SparkSession, base_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Writes the audit rows of attempts as they arrive (copies once, via
    streaming deduplication on the attempt id) and returns the log."""
    root = job_dir(spark, "attempt_stream_audit_log", base_dir)
    path = f"{root}/log"
    attempts = stream_table(spark, base_dir, "chip_attempts", max_files_per_trigger)
    events = log_events(attempts.dropDuplicates(["id"])).withColumn(
        "id", F.col("attempt_id") * 2 + F.col("seq") - 1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*LOG_COLUMNS), path, batch_id)

    run_until_caught_up(events, spark, "attempt_stream_audit_log", (base_dir,), sink)
    done = read_batches(spark, path)
    if done is None:
        return log_events(Tables(spark, base_dir).chip_attempts.limit(0)).withColumn(
            "id", F.lit(None).cast("long")).select(*LOG_COLUMNS)
    return done.select(*LOG_COLUMNS)


def change_feed_stream_upsert(spark: SparkSession, base_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Merges the change feed into the chip snapshot as it streams; returns
    the current snapshot. Each batch stores its winning changes per chip and
    column and quarantines changes for unknown chips or over-long values."""
    root = job_dir(spark, "change_feed_stream_upsert", base_dir)
    winners_path, rejected_path = f"{root}/ganadores", f"{root}/quarantine"
    chips = Tables(spark, base_dir).microchip

    def sink(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        checked = checked_changes(batch, chips).checkpoint()
        write_batch(latest_values(checked.where("motivo is null")), winners_path, batch_id)
        write_batch(checked.where("motivo is not null"), rejected_path, batch_id)

    feed = stream_table(spark, base_dir, "chip_changes", max_files_per_trigger)
    run_until_caught_up(feed, spark, "change_feed_stream_upsert", (base_dir,), sink)
    return current_snapshot(spark, chips, winners_path, f"{root}/microchip")


def current_snapshot(spark: SparkSession, chips: DataFrame, winners_path: str,
                     out_path: str) -> DataFrame:
    """Applies the best stored winner of every chip and column to ``chips``
    and writes the snapshot to ``out_path``."""
    stored = read_batches(spark, winners_path)
    if stored is None:
        return write_table(chips, out_path)
    best = stored.groupBy(F.col("microchip_id").alias("id")).agg(
        *[F.max(f"{c}_win").alias(f"{c}_win") for c in CHANGE_COLUMNS])
    merged = chips.join(best, "id", "left")
    snapshot = merged.select(
        "id", "eliminado", "codigo", "fecha_implantacion",
        *[F.when(F.col(f"{c}_win").isNotNull(), F.col(f"{c}_win.valor"))
          .otherwise(F.col(c)).alias(c) for c in CHANGE_COLUMNS])
    return write_table(snapshot, out_path)

