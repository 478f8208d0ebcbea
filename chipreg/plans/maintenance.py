"""Key maintenance with referential actions, and the clustered registry layout.

Parquet tables are immutable, so every action writes new snapshots of the
tables it touches (never over its input) and returns the result:

* :func:`cascade_chip_id_remap` - renumbers chips and carries the new ids into
  pets (``ON UPDATE CASCADE``); a mapping with repeated old or new ids, or new
  ids already used by unmapped chips, fails before anything is written.
* :func:`cascade_species_id_remap` - the same for species and their breeds.
* :func:`purge_deleted_chips` - deletes soft-deleted chips and clears the pets'
  links to them (``ON DELETE SET NULL``).
* :func:`delete_species_cascade` - deletes a species and its breeds
  (``ON DELETE CASCADE``); pets keep their text.
* :func:`clustered_registry_write` - the linked registry laid out by implant
  month, sorted by site and species, so date, site and species filters skip
  files; :func:`read_clustered` turns a date range into a partition filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chipreg.operators.keys import join_changes, key_filter
from chipreg.operators.registry import link_pets
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, write_table


class InvalidMapping(ValueError):
    """Raised when an id mapping would break key uniqueness."""


def check_mapping(rows: DataFrame, mapping: DataFrame) -> None:
    """Fails unless old ids are distinct, new ids are distinct, and no new
    id is held by a row the mapping leaves alone."""
    for col in ("old_id", "new_id"):
        if not mapping.groupBy(col).count().where(F.col("count") > 1).isEmpty():
            raise InvalidMapping(f"mapping repeats a value of {col}")
    unmapped = rows.select(F.col("id").alias("new_id")).join(
        mapping.select(F.col("old_id").alias("new_id")), "new_id", "left_anti")
    if not mapping.join(unmapped, "new_id", "left_semi").isEmpty():
        raise InvalidMapping("a new id is already used by an unmapped row")


def _mapping_key(mapping: DataFrame) -> str:
    """Tells mappings apart, so that the tables written for one don't replace those of another."""
    return str(mapping.agg(F.count("*"), F.sum(F.xxhash64("old_id", "new_id").cast("decimal(38,0)"))).first())


def remap_chip_ids(chips: DataFrame, pets: DataFrame,
                   mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(chips with new ids, pets with carried links) for ``old_id -> new_id``.

    Pets without a chip skip the join, where their null links would all meet
    in one task."""
    m = mapping.select("old_id", "new_id")
    new_chips = chips.join(m, chips["id"] == m["old_id"], "left").select(
        F.coalesce(F.col("new_id"), F.col("id")).alias("id"),
        *[c for c in chips.columns if c != "id"])
    linked = pets.where(F.col("microchip_id").isNotNull())
    new_pets = linked.join(m, linked["microchip_id"] == m["old_id"], "left").select(
        *[F.coalesce(F.col("new_id"), F.col("microchip_id")).alias("microchip_id")
          if c == "microchip_id" else F.col(c) for c in pets.columns])
    return new_chips, new_pets.unionByName(pets.where(F.col("microchip_id").isNull()))


def cascade_chip_id_remap(spark: SparkSession, base_dir: str, mapping: DataFrame) -> DataFrame:
    """Renumbers chips by ``mapping`` (columns ``old_id``, ``new_id``), writes
    new ``microchip`` and ``mascota`` snapshots and returns every pet's
    ``id, microchip_id`` after the cascade."""
    t = Tables(spark, base_dir)
    chips, pets = t.microchip, t.mascota
    check_mapping(chips, mapping)
    new_chips, new_pets = remap_chip_ids(chips, pets, mapping)
    out = job_dir(spark, "cascade_chip_id_remap", base_dir, _mapping_key(mapping))
    write_table(new_chips, f"{out}/microchip.parquet")
    written = write_table(new_pets, f"{out}/mascota.parquet")
    return written.select("id", "microchip_id")


def cascade_species_id_remap(spark: SparkSession, base_dir: str, mapping: DataFrame) -> DataFrame:
    """Renumbers species by ``mapping`` (columns ``old_id``, ``new_id``) and carries
    the new ids into their breeds; all ids change at once.

    Writes new ``especie`` and ``raza`` snapshots and returns the breeds. Old ids
    that no species has change nothing, not even breeds that name them."""
    t = Tables(spark, base_dir)
    check_mapping(t.especie, mapping)
    known = mapping.join(t.especie.select(F.col("id").alias("old_id")), "old_id", "left_semi")

    def carried(rows: DataFrame, column: str) -> DataFrame:
        new = F.coalesce("new_id", column).alias(column)
        return rows.join(known, F.col(column) == F.col("old_id"), "left").select(*[new if c == column else c for c in rows.columns])

    out = job_dir(spark, "cascade_species_id_remap", base_dir, _mapping_key(mapping))
    write_table(carried(t.especie, "id"), f"{out}/especie.parquet")
    return write_table(carried(t.raza, "especie_id"), f"{out}/raza.parquet").select("id", "especie_id", "nombre")


def without_deleted_chips(pets: DataFrame, chips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pets, chips) without the chips flagged ``eliminado = 1``; pets that pointed
    at them keep their row with a null link."""
    deleted = chips.where(F.col("eliminado") == 1).select(F.col("id").alias("microchip_id"), F.lit(True).alias("_gone"))
    kept = chips.where(~F.col("eliminado").eqNullSafe(1))
    marked = join_changes(pets, deleted, "microchip_id", key_filter(deleted.select("microchip_id")))
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "microchip_id" else F.col(c) for c in pets.columns]), kept


def purge_deleted_chips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes soft-deleted chips and clears the links to them. Writes both
    snapshots and returns every pet's ``id, microchip_id``."""
    t = Tables(spark, base_dir)
    cleared, kept = without_deleted_chips(t.mascota, t.microchip)
    out = job_dir(spark, "purge_deleted_chips", base_dir)
    write_table(kept, f"{out}/microchip.parquet")
    written = write_table(cleared, f"{out}/mascota.parquet")
    return written.select("id", "microchip_id")


PURGE_DELETED_CHIPS_SQL = """
SELECT m.id, CASE WHEN c.id IS NOT NULL THEN NULL ELSE m.microchip_id END AS microchip_id
FROM mascota m LEFT JOIN (SELECT id FROM microchip WHERE eliminado = 1) c ON c.id = m.microchip_id
"""


def delete_species_cascade(spark: SparkSession, base_dir: str, species_id: int = 7) -> DataFrame:
    """Deletes one species and its breeds; writes both catalogs and returns
    the remaining breeds. Pets hold species as text and are not touched."""
    t = Tables(spark, base_dir)
    species = t.especie.where(~F.col("id").eqNullSafe(species_id))
    breeds = t.raza.where(~F.col("especie_id").eqNullSafe(species_id))
    out = job_dir(spark, "delete_species_cascade", base_dir, species_id)
    write_table(species, f"{out}/especie.parquet")
    return write_table(breeds, f"{out}/raza.parquet").select("id", "especie_id", "nombre")


DELETE_SPECIES_CASCADE_SQL = """
SELECT id, especie_id, nombre FROM raza WHERE especie_id IS DISTINCT FROM 7
"""


CLUSTERED_SCHEMA = T.StructType([
    T.StructField("chip_id", T.LongType()), T.StructField("codigo", T.StringType()),
    T.StructField("fecha_implantacion", T.DateType()), T.StructField("veterinaria", T.StringType()),
    T.StructField("observaciones", T.StringType()), T.StructField("pet_id", T.LongType()),
    T.StructField("nombre", T.StringType()), T.StructField("especie", T.StringType()),
    T.StructField("raza", T.StringType()), T.StructField("fecha_nacimiento", T.DateType()),
    T.StructField("duenio", T.StringType()), T.StructField("mes", T.DateType()),
])


def clustered_rows(pets: DataFrame, chips: DataFrame) -> DataFrame:
    linked = link_pets(pets, chips)
    return linked.select(
        "chip_id", "codigo", "fecha_implantacion", "veterinaria", "observaciones", "pet_id",
        "nombre", "especie", "raza", "fecha_nacimiento", "duenio",
        F.trunc("fecha_implantacion", "month").alias("mes"))


def write_clustered(df: DataFrame, path: str, partitions: int | None = None,
                    max_records_per_file: int = 1_000_000) -> None:
    """Writes ``df`` partitioned by ``mes``, rows sorted by site and species.

    Range partitioning on (month, site, species, chip) spreads a big month, or
    one site's many dogs, over several tasks, and each task writes sorted files, so
    Parquet min/max statistics on site and species let filters skip row
    groups inside a month.
    """
    order = ["mes", "veterinaria", "especie", "chip_id"]
    ranges = [partitions] if partitions else []
    (df.repartitionByRange(*ranges, *order)
       .sortWithinPartitions(*order)
       .write.mode("overwrite")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy("mes")
       .parquet(path))


def read_clustered(spark: SparkSession, path: str, date_from: dt.date | None = None,
                   date_to: dt.date | None = None) -> DataFrame:
    """Reads the clustered registry; a date range becomes a filter on the
    implant date plus one on ``mes``, which prunes whole month folders."""
    df = spark.read.schema(CLUSTERED_SCHEMA).parquet(path)
    if date_from is not None:
        df = df.where((F.col("mes") >= F.trunc(F.lit(date_from), "month"))
                      & (F.col("fecha_implantacion") >= F.lit(date_from)))
    if date_to is not None:
        df = df.where((F.col("mes") <= F.lit(date_to))
                      & (F.col("fecha_implantacion") <= F.lit(date_to)))
    return df.select(*[f.name for f in CLUSTERED_SCHEMA.fields])


def clustered_registry_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the linked registry clustered by implant month and returns the
    table read back (exactly the linked rows, soft-deleted included)."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, "clustered_registry_write", base_dir)
    write_clustered(clustered_rows(t.mascota, t.microchip), f"{out}/registro")
    return read_clustered(spark, f"{out}/registro")


CLUSTERED_REGISTRY_WRITE_SQL = """
SELECT c.id AS chip_id, c.codigo, c.fecha_implantacion, c.veterinaria, c.observaciones,
       m.id AS pet_id, m.nombre, m.especie, m.raza, m.fecha_nacimiento, m.duenio,
       CAST(date_trunc('month', c.fecha_implantacion) AS DATE) AS mes
FROM mascota m JOIN microchip c ON m.microchip_id = c.id
"""

