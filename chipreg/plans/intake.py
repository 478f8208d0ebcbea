"""Loading intake batches into the registry.

A batch is validated set-wise: row rules first (required values, flag
domain, text lengths, no future date, chip link exists), then key clashes
against the registry and against lower accepted rows of the same batch.
Rejected rows go to a quarantine table with their rule and error code;
accepted rows get new ids ``max(id) + 1, + 2, ...`` in ``fila`` order and are
appended to the registry table.

Reruns are idempotent: the batch is appended as its own partition, keyed by
the batch's source and arguments, and a rerun overwrites that partition.
Strict mode fails before writing anything if any row would be rejected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold
from chipreg.operators.keys import named_keys
from chipreg.operators.numbering import dense_number
from chipreg.operators.registry import distinct_rows
from chipreg.plans.integrity import (
    RULE_DOMAIN, RULE_NOT_FUTURE, RULE_PARENT, RULE_UNIQUE, length_rules, required_rules,
    violations,
)
from chipreg.sources import schemas as S
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import append_batch, job_dir, output_root, run_key, write_table

CHIP_COLUMNS = ["eliminado", "codigo", "fecha_implantacion", "veterinaria", "observaciones"]
PET_COLUMNS = ["eliminado", "nombre", "especie", "raza", "fecha_nacimiento", "duenio",
               "microchip_id"]


class RejectedBatch(ValueError):
    """Raised in strict mode when a batch holds a rejected row."""


def chip_row_rules(as_of: dt.date) -> list[tuple[str, str, int, Column]]:
    return (
        required_rules(S.CHIP_REQUIRED)
        + [("eliminado", RULE_DOMAIN, S.ERR_CHECK, ~F.col("eliminado").isin(0, 1))]
        + length_rules(S.CHIP_TEXT_LIMITS)
        + [("fecha_implantacion", RULE_NOT_FUTURE, S.ERR_FUTURE_DATE,
            F.col("fecha_implantacion") > F.lit(as_of))]
    )


def pet_row_rules(as_of: dt.date) -> list[tuple[str, str, int, Column]]:
    return (
        required_rules(S.PET_REQUIRED)
        + length_rules(S.PET_TEXT_LIMITS)
        + [("fecha_nacimiento", RULE_NOT_FUTURE, S.ERR_FUTURE_DATE,
            F.col("fecha_nacimiento") > F.lit(as_of))]
    )


def clash_rows(df: DataFrame, columna: str, choque: str) -> DataFrame:
    """Rejections of rows whose key is taken: by the registry (``existing``) or by an earlier row (``batch``)."""
    return df.select("fila", F.lit(columna).alias("columna"), F.lit(RULE_UNIQUE).alias("regla"),
                     F.lit(S.ERR_DUPLICATE).alias("error_code"), F.lit(choque).alias("choque"))


def passes(rules: list[tuple[str, str, int, Column]]) -> Column:
    """Whether a row breaks none of the rules."""
    return ~reduce(lambda a, b: a | b, [F.coalesce(broken, F.lit(False)) for *_, broken in rules])


def _split(rows: DataFrame, key_name: str, rules: list[tuple[str, str, int, Column]], order_col: str,
           taken: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejections) of rows with a ``_key``, by the row rules and the keys of the
    registry: ``taken`` ones and, if only ``known`` ones are allowed, those.

    All that is to know about a key is gathered in one row and joined once."""
    nothing = F.lit(None).cast(rows.schema[order_col].dataType)
    mark = lambda df, first, is_taken, is_known: df.select("_key", first.alias("_first"), F.lit(is_taken).alias("_taken"), F.lit(is_known).alias("_known"))
    marks = mark(rows.where(passes(rules) & F.col("_key").isNotNull()), F.col(order_col), False, known is None)
    marks = marks.unionByName(mark(taken, nothing, True, known is None))
    if known is not None:
        marks = marks.unionByName(mark(known, nothing, False, True))
    keys = marks.groupBy("_key").agg(F.min("_first").alias("_first"), F.max("_taken").alias("_taken"), F.max("_known").alias("_known"))
    checked = rows.where("_key is not null").join(keys, "_key", "left").unionByName(rows.where("_key is null"), allowMissingColumns=True)

    if known is not None:
        rules = [*rules, (key_name, RULE_PARENT, S.ERR_NO_PARENT, F.col("_key").isNotNull() & ~F.coalesce("_known", F.lit(False)))]
    clash = passes(rules) & (F.col("_taken") | (F.col(order_col) > F.col("_first")))
    rules = [*rules, (key_name, RULE_UNIQUE, S.ERR_DUPLICATE, clash)]
    rejected = violations(checked, ["fila"], rules, {"choque": F.when(clash, F.when(F.col("_taken"), "existing").otherwise("batch"))})
    return checked.where(passes(rules)).drop("_key", "_first", "_taken", "_known"), rejected


def split_chip_batch(batch: DataFrame, chips: DataFrame, as_of: dt.date, order_col: str = "fila") -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejections) of a chip batch. Rejections hold ``fila,
    columna, regla, error_code, choque`` (``choque`` only for key clashes)."""
    rows = batch.withColumn("_key", fold("codigo"))
    taken = named_keys(chips.select(fold("codigo").alias("_key")), rows.select("_key"))
    return _split(rows, "codigo", chip_row_rules(as_of), order_col, taken)


def split_pet_batch(batch: DataFrame, pets: DataFrame, chips: DataFrame, as_of: dt.date, order_col: str = "fila") -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejections) of a pet batch, as :func:`split_chip_batch`."""
    rows = batch.withColumn("_key", F.col("microchip_id"))
    linked = named_keys(pets.select(F.col("microchip_id").alias("_key")), rows.select("_key"))
    known = named_keys(chips.select(F.col("id").alias("_key")), rows.select("_key"))
    return _split(rows, "microchip_id", pet_row_rules(as_of), order_col, linked, known)


def assign_new_ids(accepted: DataFrame, table: DataFrame, order_col: str = "fila") -> DataFrame:
    """Adds ``id`` = max(table.id) + 1, + 2, ... in ``order_col`` order."""
    numbered = dense_number(accepted, order_col, "_rn")
    base = table.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return numbered.withColumn("id", base + F.col("_rn")).drop("_rn")


def registry_table_path(spark: SparkSession, base_dir: str, table: str, load: str) -> str:
    """Where the rows that ``load`` appends to ``table`` live. Each load extends the
    given table on its own, so ids and links stay unique in its target."""
    return f"{output_root(spark)}/chipreg/registry/{run_key(base_dir)}/{load}/{table}"


def loaded_table(spark: SparkSession, base_dir: str, table: str, load: str) -> DataFrame:
    """The given table together with the rows that ``load`` appended to it."""
    given = getattr(Tables(spark, base_dir), table)
    added = spark.read.parquet(registry_table_path(spark, base_dir, table, load))
    return given.unionByName(added.select(given.columns))


def _load(spark: SparkSession, job: str, base_dir: str, table: str, accepted: DataFrame,
          rejected: DataFrame, batch: DataFrame, columns: list[str], strict: bool,
          key_parts: tuple) -> DataFrame:
    if strict and not rejected.isEmpty():
        raise RejectedBatch(f"{job}: batch has rejected rows; nothing written")
    out_dir = job_dir(spark, job, base_dir, *key_parts)
    write_table(rejected.join(batch, "fila"), f"{out_dir}/quarantine")
    result = write_table(accepted.select("fila", "id", *columns), f"{out_dir}/accepted")
    append_batch(result.select("id", *columns), registry_table_path(spark, base_dir, table, job),
                 run_key(base_dir))
    return result


def chip_intake_load(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                     strict: bool = False) -> DataFrame:
    """Validates ``chip_intake`` and appends accepted chips to ``microchip``.

    Writes the quarantine (rejected rows with rule and error code), the
    accepted rows, and the appended ``microchip`` partition; returns the
    accepted rows ``fila, id`` and values as written.
    """
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    batch = distinct_rows(t.chip_intake, "fila")
    accepted, rejected = split_chip_batch(batch, t.microchip, as_of)
    with_ids = assign_new_ids(accepted, t.microchip)
    return _load(spark, "chip_intake_load", base_dir, "microchip", with_ids, rejected, batch,
                 CHIP_COLUMNS, strict, (as_of,))


def reserved_chip_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers reserved chips from a delivery of codes and sites only.

    The delivery is ``fila, codigo, veterinaria`` of ``chip_intake``. Omitted
    columns take their defaults: not deleted, no implant date, no notes. Rejected
    rows go to a quarantine table with their error code.
    """
    t = Tables(spark, base_dir)
    batch = t.chip_intake.select("fila", "codigo", "veterinaria").distinct().select(
        "fila", F.lit(0).cast("byte").alias("eliminado"), "codigo", F.lit(None).cast("date").alias("fecha_implantacion"),
        "veterinaria", F.lit(None).cast("string").alias("observaciones"))
    accepted, rejected = split_chip_batch(batch, t.microchip, as_date(None))
    return _load(spark, "reserved_chip_import", base_dir, "microchip", assign_new_ids(accepted, t.microchip),
                 rejected, batch, CHIP_COLUMNS, False, ())


RESERVED_CHIP_IMPORT_SQL = """
WITH ok AS (
  SELECT DISTINCT fila, codigo, veterinaria, lower(strip_accents(rtrim(codigo, ' '))) AS k FROM chip_intake
  WHERE length(codigo) <= 25 AND (veterinaria IS NULL OR length(veterinaria) <= 120)
),
acc AS (
  SELECT * FROM ok WHERE k NOT IN (SELECT lower(strip_accents(rtrim(codigo, ' '))) FROM microchip)
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY fila) = 1
)
SELECT fila, (SELECT max(id) FROM microchip) + row_number() OVER (ORDER BY fila) AS id, 0 AS eliminado, codigo,
       CAST(NULL AS DATE) AS fecha_implantacion, veterinaria, CAST(NULL AS VARCHAR) AS observaciones
FROM acc
"""


CHIP_INTAKE_LOAD_SQL = """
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
acc AS (SELECT * FROM fresh f WHERE fila = (SELECT min(fila) FROM fresh g WHERE g.k = f.k))
SELECT fila, (SELECT max(id) FROM microchip) + row_number() OVER (ORDER BY fila) AS id,
       eliminado, codigo, fecha_implantacion, veterinaria, observaciones
FROM acc
"""


def pet_intake_load(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                    strict: bool = False) -> DataFrame:
    """Validates ``pet_intake`` and appends accepted pets to ``mascota``.

    Text is stored exactly as given: quotes or query words in it are data.
    Writes quarantine, accepted rows and the appended ``mascota`` partition;
    returns the accepted rows with their new ids.
    """
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    batch = distinct_rows(t.pet_intake, "fila")
    accepted, rejected = split_pet_batch(batch, t.mascota, t.microchip, as_of)
    with_ids = assign_new_ids(accepted, t.mascota)
    return _load(spark, "pet_intake_load", base_dir, "mascota", with_ids, rejected, batch,
                 PET_COLUMNS, strict, (as_of,))


PET_INTAKE_LOAD_SQL = """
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
     OR fila = (SELECT min(fila) FROM fresh g WHERE g.microchip_id = f.microchip_id)
)
SELECT fila, (SELECT max(id) FROM mascota) + row_number() OVER (ORDER BY fila) AS id,
       eliminado, nombre, especie, raza, fecha_nacimiento, duenio, microchip_id
FROM acc
"""
