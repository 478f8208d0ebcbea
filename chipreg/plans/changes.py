"""Merging the chip change feed into the chip table.

The feed carries one new value per row for a chip's ``veterinaria`` or
``observaciones``. Copies of a change (same ``change_id``) count once. A change
is valid when its chip exists and its value fits the column's limit; invalid
changes are quarantined. Per chip and column the valid change with the latest
``cambiado_en`` wins, ties broken by the higher ``change_id``, so a change
that arrives late but is older than the applied one never overrides it.

Winners are a ``max`` over ``struct(cambiado_en, change_id, valor)``: a
partial aggregate, so a chip with a huge number of changes costs one row per
map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.operators.keys import join_changes, key_filter, mark_missing
from chipreg.operators.numbering import dense_number
from chipreg.operators.registry import distinct_rows
from chipreg.sources.schemas import (
    CHIP_TEXT_LIMITS, ERR_CHECK, ERR_FUTURE_DATE, ERR_NO_PARENT, ERR_NOT_NULL, ERR_TOO_LONG, PET_REQUIRED, PET_TEXT_LIMITS,
)
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, write_table

CHANGE_COLUMNS = ("veterinaria", "observaciones")


def _value_error() -> F.Column:
    """The code of a chip change with a column that does not change or a value over its limit; null for others."""
    limits = [(F.col("columna") == c) & (F.coalesce(F.length("valor"), F.lit(0)) > CHIP_TEXT_LIMITS[c]) for c in CHANGE_COLUMNS]
    return (F.when(~F.coalesce(F.col("columna").isin(*CHANGE_COLUMNS), F.lit(False)), ERR_CHECK)
            .when(reduce(lambda a, b: a | b, limits), ERR_TOO_LONG))


def checked_changes(changes: DataFrame, chips: DataFrame) -> DataFrame:
    """Each change once, with ``motivo`` and ``error_code`` if it is invalid: no such
    chip, a value over its column's limit, or a column that does not change."""
    code = F.when(F.col("_missing"), ERR_NO_PARENT).otherwise(_value_error())
    marked = mark_missing(changes, "microchip_id", chips.select("id")).withColumn("error_code", code).drop("_missing")
    reason = F.when(F.col("error_code") == ERR_NO_PARENT, "chip_inexistente").when(F.col("error_code").isNotNull(), "valor_invalido")
    return distinct_rows(marked.withColumn("motivo", reason), "change_id")


def split_changes(changes: DataFrame, chips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, quarantined changes with their reason and error code)."""
    checked = checked_changes(changes, chips)
    return checked.where("motivo is null").drop("motivo", "error_code"), checked.where("motivo is not null")


def latest_values(valid: DataFrame) -> DataFrame:
    """Per chip: ``<col>_win`` = struct(cambiado_en, change_id, valor) of the
    winning change of each column (null when the column has no change)."""
    order = F.struct("cambiado_en", "change_id", "valor")
    return valid.groupBy("microchip_id").agg(*[
        F.max(F.when(F.col("columna") == c, order)).alias(f"{c}_win") for c in CHANGE_COLUMNS
    ])


def apply_changes(chips: DataFrame, changes: DataFrame) -> DataFrame:
    """The chip table after the feed: same rows and columns, changed values.

    Copies of a change don't alter the latest one, and changes of unknown chips meet no row."""
    wins = latest_values(changes.where(_value_error().isNull())).withColumnRenamed("microchip_id", "id")
    merged = join_changes(chips, wins, "id", key_filter(changes.select("microchip_id")))
    return merged.select(
        "id", "eliminado", "codigo", "fecha_implantacion",
        *[F.when(F.col(f"{c}_win").isNotNull(), F.col(f"{c}_win.valor"))
          .otherwise(F.col(c)).alias(c) for c in CHANGE_COLUMNS],
    )


def chip_change_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges ``chip_changes`` into ``microchip``; writes the new snapshot and
    the quarantined changes to a new location (never over the input) and
    returns the snapshot. A rerun rewrites the same snapshot."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, "chip_change_upsert", base_dir)
    _, rejected = split_changes(t.chip_changes, t.microchip)
    write_table(rejected, f"{out}/quarantine")
    return write_table(apply_changes(t.microchip, t.chip_changes), f"{out}/microchip")


_VALID_CHANGES_SQL = """
  SELECT DISTINCT * FROM chip_changes
  WHERE microchip_id IN (SELECT id FROM microchip)
    AND ((columna = 'veterinaria' AND (valor IS NULL OR length(valor) <= 120))
      OR (columna = 'observaciones' AND (valor IS NULL OR length(valor) <= 255)))
"""

CHIP_CHANGE_UPSERT_SQL = f"""
WITH v AS ({_VALID_CHANGES_SQL}),
w AS (
  SELECT microchip_id, columna, arg_max(struct_pack(v := valor), (cambiado_en, change_id)).v AS valor
  FROM v GROUP BY ALL
)
SELECT c.id, c.eliminado, c.codigo, c.fecha_implantacion,
       CASE WHEN wv.microchip_id IS NOT NULL THEN wv.valor ELSE c.veterinaria END AS veterinaria,
       CASE WHEN wo.microchip_id IS NOT NULL THEN wo.valor ELSE c.observaciones END
           AS observaciones
FROM microchip c
LEFT JOIN w wv ON wv.microchip_id = c.id AND wv.columna = 'veterinaria'
LEFT JOIN w wo ON wo.microchip_id = c.id AND wo.columna = 'observaciones'
"""


def chip_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every valid change: ``desde`` its own time,
    ``hasta`` the next change's time for the same chip and column (null for
    the current value).

    One chip may hold a large share of the feed, so changes are numbered
    densely in (chip, column, time, id) order across range partitions and each
    meets its successor through an equi-join on the number.
    """
    t = Tables(spark, base_dir)
    valid, _ = split_changes(t.chip_changes, t.microchip)
    order = ["microchip_id", "columna", "cambiado_en", "change_id"]
    numbered = dense_number(valid.select(*order, "valor"), order, "_g")
    nxt = numbered.select((F.col("_g") - 1).alias("_g"), F.col("microchip_id").alias("_nchip"),
                          F.col("columna").alias("_ncol"), F.col("cambiado_en").alias("_nts"))
    paired = numbered.join(nxt, "_g", "left")
    same_key = (F.col("_nchip") == F.col("microchip_id")) & (F.col("_ncol") == F.col("columna"))
    return paired.select(
        "microchip_id", "columna", "change_id", "valor",
        F.col("cambiado_en").alias("desde"),
        F.when(same_key, F.col("_nts")).alias("hasta"),
    )


CHIP_VALUE_HISTORY_SQL = f"""
WITH v AS ({_VALID_CHANGES_SQL})
SELECT microchip_id, columna, change_id, valor, cambiado_en AS desde,
       lead(cambiado_en) OVER (PARTITION BY microchip_id, columna
                               ORDER BY cambiado_en, change_id) AS hasta
FROM v
"""


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chip values the feed merge changes: ``id, columna, antes, despues``.

    Only chips with a winning change can differ, so the comparison joins the
    winners (not the whole snapshot) to the chips.
    """
    t = Tables(spark, base_dir)
    valid, _ = split_changes(t.chip_changes, t.microchip)
    wins = latest_values(valid).withColumnRenamed("microchip_id", "id")
    joined = t.microchip.select("id", *CHANGE_COLUMNS).join(wins, "id")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).alias("antes"),
                 F.col(f"{c}_win.valor").alias("despues"),
                 F.col(f"{c}_win").isNotNull().alias("_has"))
        for c in CHANGE_COLUMNS
    ]))
    return (joined.select("id", pairs.alias("_p"))
            .where(F.col("_p._has") & ~F.col("_p.antes").eqNullSafe(F.col("_p.despues")))
            .select("id", "_p.columna", "_p.antes", "_p.despues"))


SNAPSHOT_DIFF_SQL = f"""
WITH v AS ({_VALID_CHANGES_SQL}),
w AS (
  SELECT microchip_id, columna, arg_max(struct_pack(v := valor), (cambiado_en, change_id)).v AS valor
  FROM v GROUP BY ALL
)
SELECT c.id, w.columna,
       CASE w.columna WHEN 'veterinaria' THEN c.veterinaria ELSE c.observaciones END AS antes,
       w.valor AS despues
FROM microchip c JOIN w ON w.microchip_id = c.id
WHERE (CASE w.columna WHEN 'veterinaria' THEN c.veterinaria ELSE c.observaciones END)
      IS DISTINCT FROM w.valor
"""


def change_feed_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes to one chip and column made at the same instant, where only
    the change id decides the winner: count, distinct values, winner."""
    feed = distinct_rows(Tables(spark, base_dir).chip_changes, "change_id")
    return (
        feed.groupBy("microchip_id", "columna", "cambiado_en")
        .agg(F.count(F.lit(1)).alias("cambios"),
             (F.countDistinct("valor")
              + F.max(F.col("valor").isNull().cast("long"))).alias("valores"),
             F.max("change_id").alias("ganador"))
        .where(F.col("cambios") >= 2)
    )


CHANGE_FEED_TIES_SQL = """
SELECT microchip_id, columna, cambiado_en, count(*) AS cambios,
       count(DISTINCT valor) + max(CASE WHEN valor IS NULL THEN 1 ELSE 0 END) AS valores,
       max(change_id) AS ganador
FROM (SELECT DISTINCT * FROM chip_changes)
GROUP BY ALL HAVING count(*) >= 2
"""


PET_VALUES = ("eliminado", "nombre", "especie", "raza", "fecha_nacimiento", "duenio")


def _pet_change_error(as_of: dt.date) -> F.Column:
    """The code of the first rule that a pet change breaks; null for a valid one."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PET_REQUIRED])
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c), F.lit(0)) > limit for c, limit in PET_TEXT_LIMITS.items()])
    return (F.when(missing, ERR_NOT_NULL).when(too_long, ERR_TOO_LONG)
            .when(F.col("fecha_nacimiento") > F.lit(as_of), ERR_FUTURE_DATE))


def valid_pet_changes(changes: DataFrame, as_of: dt.date) -> DataFrame:
    return distinct_rows(changes, "change_id").where(_pet_change_error(as_of).isNull())


def apply_pet_changes(pets: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """The pet table after the feed: each pet takes all values of its latest valid change."""
    wins = (changes.where(_pet_change_error(as_of).isNull())  # copies of a change don't alter the latest one
            .groupBy(F.col("mascota_id").alias("id"))
            .agg(F.max(F.struct("cambiado_en", "change_id", *PET_VALUES)).alias("_win")))
    merged = join_changes(pets, wins, "id", key_filter(changes.select("mascota_id")))
    return merged.select(*[
        F.when(F.col("_win").isNotNull(), F.col(f"_win.{c}")).otherwise(F.col(c)).alias(c)
        if c in PET_VALUES else F.col(c) for c in pets.columns])


def rejected_pet_changes(pets: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Changes with invalid values or for unknown pets, with ``motivo`` and ``error_code``."""
    error = _pet_change_error(as_of)
    marked = mark_missing(changes, "mascota_id", pets.select("id")).where(error.isNotNull() | F.col("_missing"))
    reason = F.when(error.isNotNull(), "valor_invalido").otherwise("mascota_inexistente")
    return distinct_rows(marked.select(*changes.columns, reason.alias("motivo"), F.coalesce(error, F.lit(ERR_NO_PARENT)).alias("error_code")), "change_id")


def pet_change_upsert(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Merges ``pet_changes`` into ``mascota``; writes the new snapshot and the
    quarantined changes to a new location and returns the snapshot."""
    as_of, t = as_date(as_of), Tables(spark, base_dir)
    out = job_dir(spark, "pet_change_upsert", base_dir, as_of)
    write_table(rejected_pet_changes(t.mascota, t.pet_changes, as_of), f"{out}/quarantine")
    return write_table(apply_pet_changes(t.mascota, t.pet_changes, as_of), f"{out}/mascota")


PET_CHANGE_UPSERT_SQL = """
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM pet_changes)
  WHERE eliminado IS NOT NULL AND length(nombre) <= 60 AND length(especie) <= 30
    AND length(duenio) <= 120 AND (raza IS NULL OR length(raza) <= 60)
    AND (fecha_nacimiento IS NULL OR fecha_nacimiento <= DATE '2026-12-31')
  QUALIFY row_number() OVER (PARTITION BY mascota_id ORDER BY cambiado_en DESC, change_id DESC) = 1
)
SELECT m.* FROM mascota m WHERE id NOT IN (SELECT mascota_id FROM w)
UNION ALL
SELECT m.id, w.eliminado, w.nombre, w.especie, w.raza, w.fecha_nacimiento, w.duenio, m.microchip_id
FROM mascota m JOIN w ON w.mascota_id = m.id
"""
