"""Jobs over the whole registry: applying all pending inputs in order, and
replacing its free text by keys."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold
from chipreg.operators.keys import split_off
from chipreg.operators.registry import CHIP_DETAIL, distinct_rows
from chipreg.plans.changes import apply_changes, apply_pet_changes, rejected_pet_changes, split_changes
from chipreg.plans.intake import assign_new_ids, split_chip_batch, split_pet_batch
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, publish_folder, published_folder, write_table


def _with_chips(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """All pets with the given chip columns; pets without a link skip the join,
    where they would all meet in one task."""
    linked = pets.where("microchip_id is not null").join(chips, "microchip_id", "left")
    return linked.unionByName(pets.where("microchip_id is null"), allowMissingColumns=True)


def _refresh_dir(spark: SparkSession, base_dir: str, as_of: dt.date) -> str:
    return job_dir(spark, "registry_refresh", base_dir, as_of)


def refreshed(spark: SparkSession, base_dir: str, as_of: dt.date, out: str) -> tuple[DataFrame, DataFrame]:
    """(pets, chips) after all pending inputs, for the caller to write: new chips, chip
    changes, pet changes, new pets. Each step works on the tables that the one
    before left; what it rejects goes to ``quarantine`` below ``out`` with its error code."""
    t = Tables(spark, base_dir)
    batch = write_table(distinct_rows(t.chip_intake, "fila"), f"{out}/batch/chip_intake")
    rejected, accepted = split_off(batch, split_chip_batch(batch, t.microchip, as_of)[1], "fila")
    write_table(rejected, f"{out}/quarantine/chip_intake")
    new = write_table(assign_new_ids(accepted, t.microchip).select(t.microchip.columns), f"{out}/new_chips")
    chips = t.microchip.unionByName(new)
    write_table(split_changes(t.chip_changes, chips)[1], f"{out}/quarantine/chip_changes")

    write_table(rejected_pet_changes(t.mascota, t.pet_changes, as_of), f"{out}/quarantine/pet_changes")
    # The feeds change neither ids nor links, so the new pets are checked against those from before.
    batch = write_table(distinct_rows(t.pet_intake, "fila"), f"{out}/batch/pet_intake")
    rejected, accepted = split_off(batch, split_pet_batch(batch, t.mascota, chips, as_of)[1], "fila")
    write_table(rejected, f"{out}/quarantine/pet_intake")
    new = assign_new_ids(accepted, t.mascota).select(t.mascota.columns)
    return apply_pet_changes(t.mascota, t.pet_changes, as_of).unionByName(new), apply_changes(chips, t.chip_changes)


def refresh_tables(spark: SparkSession, base_dir: str, as_of: dt.date, out: str) -> tuple[DataFrame, DataFrame]:
    """(pets, chips) of :func:`refreshed`, written below ``out``."""
    pets, chips = refreshed(spark, base_dir, as_of, out)
    return write_table(pets, f"{out}/mascota"), write_table(chips, f"{out}/microchip")


def registry_refresh(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Brings the registry up to date (:func:`refresh_tables`) and returns the
    final pets with their chips' details.

    All tables of a run are written to a folder of its own. The run is published
    by naming that folder, which is the last step, so a failed run publishes
    nothing; :func:`refreshed_table` reads what was published last.
    """
    as_of = as_date(as_of)
    home = _refresh_dir(spark, base_dir, as_of)
    out = f"{home}/{uuid.uuid4().hex}"
    pets, chips = refresh_tables(spark, base_dir, as_of, out)
    publish_folder(spark, home, out)
    details = chips.select(F.col("id").alias("microchip_id"), *CHIP_DETAIL)
    return _with_chips(pets, details).select(*pets.columns, *CHIP_DETAIL)


def refreshed_table(spark: SparkSession, base_dir: str, table: str, as_of: dt.date | str | None = None) -> DataFrame:
    """``microchip``, ``mascota`` or a table below ``quarantine/`` as the last successful refresh left it."""
    out = published_folder(spark, _refresh_dir(spark, base_dir, as_date(as_of)))
    if out is None:
        raise LookupError(f"the registry of {base_dir} has not been refreshed")
    return spark.read.parquet(f"{out}/{table}")


def registry_text_to_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys in place of owner, species, breed and site text, one row per pet.

    An owner's key is the lowest id of the owner's pets; an owner table with one
    spelling each is written beside. Text that names no catalog row gives null.
    """
    t = Tables(spark, base_dir)
    named = lambda table, key, *more: table.groupBy(fold("nombre").alias(f"_{key}"), *more).agg(F.min("id").alias(key))
    owners = write_table(
        t.mascota.groupBy(fold("duenio").alias("_owner")).agg(F.min("id").alias("duenio_id"), F.min("duenio").alias("duenio")),
        f"{job_dir(spark, 'registry_text_to_keys', base_dir)}/duenio")
    sites = t.microchip.select(F.col("id").alias("microchip_id"), fold("veterinaria").alias("_sede_id"))
    pets = t.mascota.select("id", "microchip_id", fold("duenio").alias("_owner"),
                            fold("especie").alias("_especie_id"), fold("raza").alias("_raza_id"))
    keyed = (_with_chips(pets, sites).join(owners, "_owner", "left")
             .join(named(t.especie, "especie_id"), "_especie_id", "left")
             .join(named(t.raza, "raza_id", "especie_id"), ["_raza_id", "especie_id"], "left")
             .join(named(t.veterinaria_cat, "sede_id"), "_sede_id", "left"))
    return keyed.select("id", "duenio_id", "especie_id", "raza_id", "microchip_id", "sede_id")


_K = "lower(strip_accents(rtrim({}, ' ')))"
REGISTRY_TEXT_TO_KEYS_SQL = f"""
SELECT m.id, min(m.id) OVER (PARTITION BY {_K.format('m.duenio')}) AS duenio_id, e.id AS especie_id, r.id AS raza_id,
       m.microchip_id, v.id AS sede_id
FROM mascota m
LEFT JOIN (SELECT {_K.format('nombre')} AS k, min(id) AS id FROM especie GROUP BY 1) e ON e.k = {_K.format('m.especie')}
LEFT JOIN (SELECT {_K.format('nombre')} AS k, especie_id, min(id) AS id FROM raza GROUP BY 1, 2) r
  ON r.k = {_K.format('m.raza')} AND r.especie_id = e.id
LEFT JOIN microchip c ON c.id = m.microchip_id
LEFT JOIN (SELECT {_K.format('nombre')} AS k, min(id) AS id FROM veterinaria_cat GROUP BY 1) v ON v.k = {_K.format('c.veterinaria')}
"""
