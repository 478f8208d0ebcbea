"""Jobs about owners: where they last went, how they are spelled, and which of
their pets wait for a chip or are registered twice.

There is no owner table; an owner is a text typed on pets and visits. Values
are reduced to one row per owner before they meet other tables, so the shelter
that owns a tenth of all pets costs one row there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date, days_back
from chipreg.functions.text import fold
from chipreg.operators.numbering import dense_number
from chipreg.operators.registry import attach_catalog_id, link_pets
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, write_table

_K = "lower(strip_accents(rtrim({}, ' ')))"
_TIGHT = r"regexp_replace(lower(strip_accents({})), '[\s\p{{Z}}\p{{P}}\x0B\x85]', '', 'g')"


def last_visit_sites(t: Tables, as_of: dt.date) -> DataFrame:
    """``_owner, sede_id``: the catalog site of each owner's last dated visit."""
    last = (t.visitas.where(F.col("fecha") <= F.lit(as_of)).groupBy(fold("duenio").alias("_owner"))
            .agg(F.max(F.struct("fecha", "id", "veterinaria")).alias("_last"))
            .select("_owner", F.col("_last.veterinaria").alias("_site")))
    return attach_catalog_id(last, "_site", t.veterinaria_cat, "sede_id").select("_owner", "sede_id")


def waiting_pets(t: Tables, as_of: dt.date) -> DataFrame:
    """Pets already born that have no chip: no link, or a link to no chip."""
    pets = t.mascota.where(F.coalesce(F.col("fecha_nacimiento") <= F.lit(as_of), F.lit(True)))
    chips = t.microchip.select(F.col("id").alias("microchip_id"))
    dangling = pets.where("microchip_id is not null").join(chips, "microchip_id", "left_anti")
    return pets.where("microchip_id is null").unionByName(dangling)


def implant_backlog_by_site(spark: SparkSession, base_dir: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Pets that wait for a chip, counted per site of their owner's last visit;
    the null site holds those of owners without a recognised last site."""
    as_of, t = as_date(as_of), Tables(spark, base_dir)
    per_owner = waiting_pets(t, as_of).groupBy(fold("duenio").alias("_owner")).agg(F.count("*").alias("_n"))
    return (per_owner.join(last_visit_sites(t, as_of), "_owner", "left")
            .groupBy("sede_id").agg(F.sum("_n").alias("mascotas")))


_WAITING_SQL = f"""
last AS (
  SELECT {_K.format('duenio')} AS k, arg_max(struct_pack(v := veterinaria), (fecha, id)).v AS v
  FROM visitas WHERE fecha <= DATE '2026-12-31' GROUP BY 1
),
waiting AS (
  SELECT m.id, m.eliminado, c.id AS sede_id
  FROM mascota m LEFT JOIN last ON last.k = {_K.format('m.duenio')}
  LEFT JOIN veterinaria_cat c ON {_K.format('c.nombre')} = {_K.format('last.v')}
  WHERE (m.microchip_id IS NULL OR m.microchip_id NOT IN (SELECT id FROM microchip))
    AND (m.fecha_nacimiento IS NULL OR m.fecha_nacimiento <= DATE '2026-12-31')
)
"""
IMPLANT_BACKLOG_BY_SITE_SQL = f"WITH {_WAITING_SQL} SELECT sede_id, count(*) AS mascotas FROM waiting GROUP BY 1"


def _ranked(df: DataFrame, id_name: str) -> DataFrame:
    """``sede_id, _rank, <id_name>``: place of each id within its site, without
    sending a site's rows to one task."""
    numbered = dense_number(df.where("sede_id is not null").select("sede_id", id_name), ["sede_id", id_name], "_n")
    first = numbered.groupBy("sede_id").agg(F.min("_n").alias("_first"))
    return numbered.join(first, "sede_id").select("sede_id", (F.col("_n") - F.col("_first")).alias("_rank"), id_name)


def assign_reserved_chips(spark: SparkSession, base_dir: str,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Links waiting pets to free chips of the site their owner last visited,
    both in id order. Writes the pets with their new links and returns the pairs."""
    as_of, t = as_date(as_of), Tables(spark, base_dir)
    pets = (waiting_pets(t, as_of).where("eliminado = 0").select(F.col("id").alias("mascota_id"), fold("duenio").alias("_owner"))
            .join(last_visit_sites(t, as_of), "_owner"))
    taken = t.mascota.where("microchip_id is not null").select(F.col("microchip_id").alias("id"))
    free = attach_catalog_id(t.microchip.where("eliminado = 0").join(taken, "id", "left_anti"),
                             "veterinaria", t.veterinaria_cat, "sede_id").withColumnRenamed("id", "microchip_id")
    out = job_dir(spark, "assign_reserved_chips", base_dir, as_of)
    pairs = write_table(_ranked(pets, "mascota_id").join(_ranked(free, "microchip_id"), ["sede_id", "_rank"])
                        .select("mascota_id", "microchip_id", "sede_id"), f"{out}/pairs")
    new = pairs.select(F.col("mascota_id").alias("id"), F.col("microchip_id").alias("_chip"))
    linked = t.mascota.join(new, "id", "left").withColumn("microchip_id", F.coalesce("_chip", "microchip_id"))
    write_table(linked.select(t.mascota.columns), f"{out}/mascota")
    return pairs


ASSIGN_RESERVED_CHIPS_SQL = f"""
WITH {_WAITING_SQL},
p AS (SELECT id, sede_id, row_number() OVER (PARTITION BY sede_id ORDER BY id) AS n
      FROM waiting WHERE eliminado = 0 AND sede_id IS NOT NULL),
c AS (SELECT m.id, v.id AS sede_id, row_number() OVER (PARTITION BY v.id ORDER BY m.id) AS n
      FROM microchip m JOIN veterinaria_cat v ON {_K.format('v.nombre')} = {_K.format('m.veterinaria')}
      WHERE m.eliminado = 0 AND m.id NOT IN (SELECT microchip_id FROM mascota WHERE microchip_id IS NOT NULL))
SELECT p.id AS mascota_id, c.id AS microchip_id, p.sede_id FROM p JOIN c USING (sede_id, n)
"""


def bare_name(column: str) -> Column:
    """An owner's name without case, accents, white space and punctuation."""
    return F.regexp_replace(fold(column), r"(?U)[\s\p{Z}\p{P}]", "")


def _owners(t: Tables) -> DataFrame:
    """One row per owner: ``duenio`` (smallest spelling), ``_tight``, ``mascotas, visitas``."""
    both = t.mascota.select("duenio", F.lit(1).alias("_pet")).unionByName(t.visitas.select("duenio", F.lit(0).alias("_pet")))
    spellings = both.groupBy("duenio").agg(F.sum("_pet").alias("mascotas"), F.sum(1 - F.col("_pet")).alias("visitas"))
    owners = spellings.groupBy(fold("duenio").alias("_owner")).agg(
        F.min("duenio").alias("duenio"), F.sum("mascotas").alias("mascotas"), F.sum("visitas").alias("visitas"))
    return owners.withColumn("_tight", bare_name("_owner")).where("_tight != ''")


def owner_merge_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners that differ from another one only by inner spaces or punctuation."""
    owners = _owners(Tables(spark, base_dir))
    groups = owners.groupBy("_tight").agg(F.min("duenio").alias("grupo"), F.count("*").alias("_n")).where("_n > 1")
    return owners.join(groups, "_tight").select("duenio", "grupo", "mascotas", "visitas")


_OWNERS_SQL = f"""
o AS (
  SELECT min(duenio) AS duenio, min({_TIGHT.format('duenio')}) AS t, sum(p) AS mascotas, sum(1 - p) AS visitas
  FROM (SELECT duenio, 1 AS p FROM mascota UNION ALL SELECT duenio, 0 FROM visitas)
  GROUP BY {_K.format('duenio')}
)
"""
OWNER_MERGE_CANDIDATES_SQL = f"""
WITH {_OWNERS_SQL}
SELECT duenio, min(duenio) OVER (PARTITION BY t) AS grupo, CAST(mascotas AS BIGINT) AS mascotas, CAST(visitas AS BIGINT) AS visitas
FROM o WHERE t != '' QUALIFY count(*) OVER (PARTITION BY t) > 1
"""


def owner_typo_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of owners whose names differ by one inserted, deleted or replaced character.

    Such names become equal when each loses at most one character. What is left of a
    name meets by its hash, with a hash for the name, and only the names of pairs found are compared.
    """
    # Both uses below need every column of ``names``, so Spark computes them once.
    names = _owners(Tables(spark, base_dir)).groupBy("_tight").agg(F.min("duenio").alias("duenio")).where("duenio is not null")
    rest = F.transform(F.sequence(F.lit(1), F.length("_tight")), lambda i: F.xxhash64(F.concat(
        F.col("_tight").substr(F.lit(1), i - 1), F.col("_tight").substr(i + 1, F.length("_tight")))))
    keys = names.select(F.xxhash64("_tight").alias("_name"), F.explode(F.array_distinct(F.array_append(rest, F.xxhash64("_tight")))).alias("_key"))
    side = lambda df, n: df.select(*[F.col(c).alias(f"{c}{n}" if c != "_key" else c) for c in df.columns])
    met = side(keys, 1).join(side(keys, 2), "_key").where("_name1 < _name2").select("_name1", "_name2").distinct()
    named = names.select(F.xxhash64("_tight").alias("_name"), "_tight", "duenio")
    pairs = met.join(side(named, 1), "_name1").join(side(named, 2), "_name2")
    return (pairs.where(F.levenshtein("_tight1", "_tight2") == 1)
            .select(F.least("duenio1", "duenio2").alias("duenio_a"), F.greatest("duenio1", "duenio2").alias("duenio_b")).distinct())


OWNER_TYPO_PAIRS_SQL = f"""
WITH {_OWNERS_SQL}, n AS (SELECT t, min(duenio) AS duenio FROM o WHERE t != '' GROUP BY t)
SELECT least(a.duenio, b.duenio) AS duenio_a, greatest(a.duenio, b.duenio) AS duenio_b
FROM n a JOIN n b ON a.t < b.t AND abs(length(a.t) - length(b.t)) <= 1 AND levenshtein(a.t, b.t) = 1
"""


def duplicate_pets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pets registered more than once: same owner, name, species and birth date."""
    keys = ["_owner", "_name", "_species", "fecha_nacimiento"]
    pets = Tables(spark, base_dir).mascota.where("fecha_nacimiento is not null").select(
        "id", "fecha_nacimiento", fold("duenio").alias("_owner"), fold("nombre").alias("_name"), fold("especie").alias("_species"))
    groups = pets.groupBy(keys).agg(F.min("id").alias("primera_id"), F.count("*").alias("copias")).where("copias > 1")
    return pets.join(groups, keys).select("id", "primera_id", "copias")


DUPLICATE_PETS_SQL = f"""
SELECT id, min(id) OVER w AS primera_id, count(*) OVER w AS copias
FROM mascota WHERE fecha_nacimiento IS NOT NULL
WINDOW w AS (PARTITION BY {_K.format('duenio')}, {_K.format('nombre')}, {_K.format('especie')}, fecha_nacimiento)
QUALIFY copias > 1
"""


def reserved_implants_due(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                          min_age: int = 60) -> DataFrame:
    """Linked pets younger than ``min_age`` days, the day they reach it, and their chip's site."""
    as_of, t = as_date(as_of), Tables(spark, base_dir)
    young = link_pets(t.mascota.where(F.col("fecha_nacimiento") > F.lit(days_back(as_of, min_age))), t.microchip)
    return attach_catalog_id(young, "veterinaria", t.veterinaria_cat, "sede_id").select(
        F.col("pet_id").alias("mascota_id"), "microchip_id", "sede_id", F.date_add("fecha_nacimiento", min_age).alias("fecha_apta"))


RESERVED_IMPLANTS_DUE_SQL = f"""
SELECT m.id AS mascota_id, m.microchip_id, v.id AS sede_id, m.fecha_nacimiento + 60 AS fecha_apta
FROM mascota m JOIN microchip c ON c.id = m.microchip_id
LEFT JOIN veterinaria_cat v ON {_K.format('v.nombre')} = {_K.format('c.veterinaria')}
WHERE m.fecha_nacimiento > DATE '2026-12-31' - 60
"""
