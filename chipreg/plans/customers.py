"""Owners as customers: profiles, past owners of a pet, merging spellings of one
person, and erasing the names of owners who asked for it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold
from chipreg.operators.components import connected_components
from chipreg.operators.numbering import dense_number
from chipreg.operators.registry import attach_catalog_id
from chipreg.plans.changes import valid_pet_changes
from chipreg.plans.owners import bare_name
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, publish_folder, published_folder, write_table

#: Stands in place of an erased name. Bare of letters and digits, it names nobody.
ERASED = "***"
#: The tables that hold owners' names, and the column that tells their rows apart.
OWNER_TABLES = {"mascota": "id", "visitas": "id", "pet_intake": "fila", "pet_changes": "change_id"}


def owner_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per owner of a pet or a visit: counts, first and last visit, and the site visited most.

    Sites that tie are told apart by their latest visit, then by the lower id."""
    t = Tables(spark, base_dir)
    pets = t.mascota.groupBy(fold("duenio").alias("_owner"), "duenio").agg(F.count("*").alias("mascotas"))
    visits = t.visitas.groupBy(fold("duenio").alias("_owner"), "duenio", fold("veterinaria").alias("_site")).agg(
        F.count("*").alias("visitas"), F.min("fecha").alias("primera_visita"), F.max("fecha").alias("ultima_visita"))
    owners = pets.unionByName(visits.drop("_site"), allowMissingColumns=True).groupBy("_owner").agg(
        F.min("duenio").alias("duenio"), F.coalesce(F.sum("mascotas"), F.lit(0)).alias("mascotas"),
        F.coalesce(F.sum("visitas"), F.lit(0)).alias("visitas"), F.min("primera_visita").alias("primera_visita"), F.max("ultima_visita").alias("ultima_visita"))
    sites = attach_catalog_id(visits, "_site", t.veterinaria_cat, "sede_id").where("sede_id is not null").groupBy("_owner", "sede_id").agg(
        F.sum("visitas").alias("n"), F.max("ultima_visita").alias("last"))
    usual = sites.groupBy("_owner").agg(F.max_by("sede_id", F.struct("n", "last", -F.col("sede_id").cast("int"))).alias("sede_id"))
    return owners.join(usual, "_owner", "left").drop("_owner")


_K = "lower(strip_accents(rtrim({}, ' ')))"
OWNER_PROFILES_SQL = f"""
WITH p AS (SELECT {_K.format('duenio')} AS k, min(duenio) AS d, count(*) AS n FROM mascota GROUP BY 1),
v AS (SELECT {_K.format('duenio')} AS k, min(duenio) AS d, count(*) AS n, min(fecha) AS a, max(fecha) AS b FROM visitas GROUP BY 1),
s AS (
  SELECT {_K.format('v.duenio')} AS k, c.id FROM visitas v JOIN veterinaria_cat c ON {_K.format('c.nombre')} = {_K.format('v.veterinaria')}
  GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, max(fecha) DESC NULLS LAST, c.id) = 1
)
SELECT least(p.d, v.d) AS duenio, coalesce(p.n, 0) AS mascotas, coalesce(v.n, 0) AS visitas, v.a AS primera_visita,
       v.b AS ultima_visita, s.id AS sede_id
FROM p FULL JOIN v ON p.k = v.k LEFT JOIN s ON s.k = coalesce(p.k, v.k)
"""


def ownership_history(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Who owned each pet and when: its stored owner, then each valid change that names another one.

    Owners are numbered in time order over range partitions and meet their
    neighbours by number, so that no task has to hold all changes of one pet."""
    as_of, t = as_date(as_of), Tables(spark, base_dir)
    changes = valid_pet_changes(t.pet_changes, as_of).select(
        "mascota_id", F.col("cambiado_en").alias("desde"), "change_id", "duenio")
    changed = changes.select("mascota_id").distinct()
    pets = t.mascota.select(F.col("id").alias("mascota_id"), F.lit(None).cast("timestamp").alias("desde"), F.lit(None).cast("long").alias("change_id"), "duenio")
    order = ["mascota_id", "desde", "change_id"]
    rows = pets.join(changed, "mascota_id", "left_semi").unionByName(changes.join(pets, "mascota_id", "left_semi"))
    numbered = dense_number(rows.withColumn("_owner", fold("duenio")), order, "_n")
    before = numbered.select((F.col("_n") + 1).alias("_n"), F.col("_owner").alias("_before"))
    starts = dense_number(numbered.join(before, "_n", "left").where("change_id is null or _owner != _before").drop("_n"), order, "_n")
    first = starts.where("change_id is null").select("mascota_id", F.col("_n").alias("_first"))
    after = starts.select((F.col("_n") - 1).alias("_n"), F.col("desde").alias("hasta"))  # null where the next pet begins
    periods = starts.join(first, "mascota_id").join(after, "_n", "left").select(
        "mascota_id", (F.col("_n") - F.col("_first") + 1).alias("periodo"), "duenio", "desde", "hasta")
    same = pets.join(changed, "mascota_id", "left_anti").select(
        "mascota_id", F.lit(1).cast("long").alias("periodo"), "duenio", "desde", F.col("desde").alias("hasta"))
    return periods.unionByName(same)


OWNERSHIP_HISTORY_SQL = f"""
WITH r AS (
  SELECT id AS mascota_id, NULL AS desde, NULL AS change_id, duenio FROM mascota
  UNION ALL
  SELECT DISTINCT mascota_id, cambiado_en, change_id, duenio FROM pet_changes
  WHERE eliminado IS NOT NULL AND length(nombre) <= 60 AND length(especie) <= 30 AND length(duenio) <= 120
    AND (raza IS NULL OR length(raza) <= 60) AND (fecha_nacimiento IS NULL OR fecha_nacimiento <= DATE '2026-12-31')
    AND mascota_id IN (SELECT id FROM mascota)
),
s AS (
  SELECT *, {_K.format('duenio')} IS DISTINCT FROM lag({_K.format('duenio')}) OVER w AS nuevo FROM r
  WINDOW w AS (PARTITION BY mascota_id ORDER BY desde NULLS FIRST, change_id NULLS FIRST)
)
SELECT mascota_id, row_number() OVER w AS periodo, duenio, desde, lead(desde) OVER w AS hasta FROM s WHERE nuevo
WINDOW w AS (PARTITION BY mascota_id ORDER BY desde NULLS FIRST, change_id NULLS FIRST)
"""


def owner_merge_apply(spark: SparkSession, base_dir: str, pairs: DataFrame) -> DataFrame:
    """Gives one name to all spellings of each person, in pets and visits.

    ``pairs`` (``duenio_a, duenio_b``) were confirmed to be one person, as are all
    that are linked through others. The spelling stored most often stays. Writes
    both tables and returns ``duenio, duenio_final`` for every stored text."""
    t = Tables(spark, base_dir)
    stored = t.mascota.select("duenio").unionByName(t.visitas.select("duenio")).groupBy("duenio").count()
    people = connected_components(pairs.select(bare_name("duenio_a").alias("a"), bare_name("duenio_b").alias("b")).where("a != '' and b != ''"))
    named = stored.withColumn("node", bare_name("duenio")).join(people, "node", "left")
    # A text without letters and digits names nobody and stays alone.
    person = F.when(F.col("node") == "", F.struct(F.lit(True).alias("alone"), F.col("duenio").alias("name"))).otherwise(
        F.struct(F.lit(False).alias("alone"), F.coalesce("component", "node").alias("name")))
    named = named.select("duenio", "count", person.alias("person"))
    final = named.groupBy("person").agg(F.min(F.struct(-F.col("count"), "duenio")).alias("_most"))
    out = job_dir(spark, "owner_merge_apply", base_dir)
    names = write_table(named.join(final, "person").select("duenio", F.col("_most.duenio").alias("duenio_final"), F.col("count").alias("filas")), f"{out}/nombres")
    # A table of its own, so that Spark knows how few names change and need not shuffle the rows.
    changed = write_table(names.where("duenio != duenio_final").select("duenio", "duenio_final"), f"{out}/cambios")
    for table in ("mascota", "visitas"):
        rows = getattr(t, table)
        merged = rows.join(changed, "duenio", "left").withColumn("duenio", F.coalesce("duenio_final", "duenio"))
        write_table(merged.select(rows.columns), f"{out}/{table}.parquet")
    return names.select("duenio", "duenio_final")


def erase_owner_data(spark: SparkSession, base_dir: str, owners: DataFrame) -> DataFrame:
    """Replaces the names of the given owners (column ``duenio``) in every table that holds them.

    Spellings that differ in case, accents, white space or punctuation are the same
    owner. All four tables are published together once every one is written, so
    that a failed run leaves none half erased. Returns ``tabla, id`` of the rows."""
    home = job_dir(spark, "erase_owner_data", base_dir)
    out = f"{home}/{uuid.uuid4().hex}"
    listed = write_table(owners.select(bare_name("duenio").alias("_name")).where("_name != ''").distinct(), f"{out}/buscados")
    found = None
    for table, key in OWNER_TABLES.items():
        rows = getattr(Tables(spark, base_dir), table)
        named = rows.join(listed.withColumn("_gone", F.lit(True)), bare_name("duenio") == F.col("_name"), "left")
        write_table(named.withColumn("duenio", F.when(F.col("_gone"), ERASED).otherwise(F.col("duenio"))).select(rows.columns), f"{out}/{table}.parquet")
        hits = named.where("_gone").select(F.lit(table).alias("tabla"), F.col(key).alias("id")).distinct()
        found = hits if found is None else found.unionByName(hits)
    found = write_table(found, f"{out}/filas")
    publish_folder(spark, home, out)
    return found


def erased_tables(spark: SparkSession, base_dir: str) -> str | None:
    """The folder with the tables that the last successful erasure wrote."""
    return published_folder(spark, job_dir(spark, "erase_owner_data", base_dir))
