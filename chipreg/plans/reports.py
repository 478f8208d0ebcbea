"""Registry reports: implant counts, age-at-implant lists, owners and initials.

Every report starts from the linked registry (pets joined to their chips) or
from one core table. Text arguments (species, site, owner) compare ignoring
case, accents and trailing spaces; a species or site argument may be a
catalog id, resolved against its catalog inside the plan.

Date windows are "on or after a cutoff" with no upper bound; the cutoff is a
constant expression of ``as_of``, so Catalyst folds it and pushes it into the
chip scan.

Each ``*_SQL`` constant states the same result for DuckDB over the tables
registered as views under their names, with the default arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date, days_back, months_back
from chipreg.functions.text import fold, fold_literal
from chipreg.operators.grouping import count_with_label
from chipreg.operators.registry import catalog_key, link_pets
from chipreg.sources.tables import Tables

# SQL fragment: the folded comparison key, DuckDB spelling.
def _k(expr: str) -> str:
    return f"lower(strip_accents(rtrim({expr}, ' ')))"


_LINKED = "mascota m JOIN microchip c ON m.microchip_id = c.id"
_AS_OF = "DATE '2026-12-31'"


def _species_window(t: Tables, species: int | str, months: int, as_of: dt.date) -> DataFrame:
    linked = link_pets(t.mascota, t.microchip)
    return linked.where(
        (F.col("fecha_implantacion") >= months_back(as_of, months))
        & (fold("especie") == catalog_key(t.especie, species))
    )


def species_count(spark: SparkSession, base_dir: str, species: int | str = 1, months: int = 12,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Pets of one species (default catalog species 1) implanted in the
    trailing ``months`` up to ``as_of``: exactly one row, 0 when none."""
    t = Tables(spark, base_dir)
    rows = _species_window(t, species, months, as_date(as_of))
    return rows.agg(F.count(F.lit(1)).alias("perros_ultimo_ano"))


SPECIES_COUNT_SQL = f"""
SELECT count(*) AS perros_ultimo_ano FROM {_LINKED}
WHERE {_k('m.especie')} = (SELECT {_k('nombre')} FROM especie WHERE id = 1)
  AND c.fecha_implantacion >= CAST({_AS_OF} - INTERVAL 12 MONTH AS DATE)
"""


def species_count_by_site(spark: SparkSession, base_dir: str, species: int | str = 1,
                          months: int = 12, as_of: dt.date | str | None = None) -> DataFrame:
    """:func:`species_count` split by clinic site group, largest first.

    Site spellings equal ignoring case, accents and trailing spaces form one
    group, labelled by its smallest spelling; null sites form one group.
    """
    t = Tables(spark, base_dir)
    rows = _species_window(t, species, months, as_date(as_of))
    keyed = rows.withColumn("_site", fold("veterinaria"))
    return (
        count_with_label(keyed, ["_site"], "veterinaria", "sede", "perros_atendidos")
        .select("sede", "perros_atendidos")
        .orderBy(F.desc("perros_atendidos"), F.asc_nulls_first("sede"))
    )


SPECIES_COUNT_BY_SITE_SQL = f"""
SELECT min(c.veterinaria) AS sede, count(*) AS perros_atendidos FROM {_LINKED}
WHERE {_k('m.especie')} = (SELECT {_k('nombre')} FROM especie WHERE id = 1)
  AND c.fecha_implantacion >= CAST({_AS_OF} - INTERVAL 12 MONTH AS DATE)
GROUP BY {_k('c.veterinaria')}
"""


def monthly_count_at_site(spark: SparkSession, base_dir: str, species: int | str = 2,
                          site: int | str = 1, months: int = 12,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Pets of one species implanted at one site, per calendar month of the
    trailing window, newest month first."""
    t = Tables(spark, base_dir)
    rows = _species_window(t, species, months, as_date(as_of)).where(
        fold("veterinaria") == catalog_key(t.veterinaria_cat, site)
    )
    keyed = rows.select(F.year("fecha_implantacion").alias("anio"),
                        F.month("fecha_implantacion").alias("mes"), "veterinaria")
    return (
        count_with_label(keyed, ["anio", "mes"], "veterinaria", "sede", "gatos_atendidos")
        .orderBy(F.desc("anio"), F.desc("mes"))
    )


MONTHLY_COUNT_AT_SITE_SQL = f"""
SELECT CAST(year(c.fecha_implantacion) AS INTEGER) AS anio,
       CAST(month(c.fecha_implantacion) AS INTEGER) AS mes,
       min(c.veterinaria) AS sede, count(*) AS gatos_atendidos
FROM {_LINKED}
WHERE {_k('m.especie')} = (SELECT {_k('nombre')} FROM especie WHERE id = 2)
  AND {_k('c.veterinaria')} = (SELECT {_k('nombre')} FROM veterinaria_cat WHERE id = 1)
  AND c.fecha_implantacion >= CAST({_AS_OF} - INTERVAL 12 MONTH AS DATE)
GROUP BY 1, 2
"""


def monthly_count_by_site(spark: SparkSession, base_dir: str, species: int | str = 2,
                          months: int = 6, as_of: dt.date | str | None = None) -> DataFrame:
    """Pets of one species implanted per calendar month and site group in the
    trailing window (the registry's first benchmark query)."""
    t = Tables(spark, base_dir)
    rows = _species_window(t, species, months, as_date(as_of))
    keyed = rows.select(F.year("fecha_implantacion").alias("anio"),
                        F.month("fecha_implantacion").alias("mes"),
                        fold("veterinaria").alias("_site"), "veterinaria")
    return (
        count_with_label(keyed, ["anio", "mes", "_site"], "veterinaria", "sede", "gatos_atendidos")
        .select("anio", "mes", "sede", "gatos_atendidos")
        .orderBy(F.desc("anio"), F.desc("mes"), F.desc("gatos_atendidos"), F.asc_nulls_first("sede"))
    )


MONTHLY_COUNT_BY_SITE_SQL = f"""
SELECT CAST(year(c.fecha_implantacion) AS INTEGER) AS anio,
       CAST(month(c.fecha_implantacion) AS INTEGER) AS mes,
       min(c.veterinaria) AS sede, count(*) AS gatos_atendidos
FROM {_LINKED}
WHERE {_k('m.especie')} = (SELECT {_k('nombre')} FROM especie WHERE id = 2)
  AND c.fecha_implantacion >= CAST({_AS_OF} - INTERVAL 6 MONTH AS DATE)
GROUP BY 1, 2, {_k('c.veterinaria')}
"""


def _gap() -> F.Column:
    return F.datediff("fecha_implantacion", "fecha_nacimiento")


def _age_columns() -> list:
    return [F.col("nombre").alias("mascota"), "especie", "raza", "fecha_nacimiento",
            "fecha_implantacion"]


def implanted_at_age(spark: SparkSession, base_dir: str, days: int = 100) -> DataFrame:
    """Linked pets implanted exactly ``days`` days after birth."""
    t = Tables(spark, base_dir)
    linked = link_pets(t.mascota, t.microchip)
    return linked.where(_gap() == days).select(*_age_columns(), _gap().alias("dias_diferencia"))


_GAP_SQL = "CAST(date_diff('day', m.fecha_nacimiento, c.fecha_implantacion) AS INTEGER)"

IMPLANTED_AT_AGE_SQL = f"""
SELECT m.nombre AS mascota, m.especie, m.raza, m.fecha_nacimiento, c.fecha_implantacion,
       {_GAP_SQL} AS dias_diferencia
FROM {_LINKED} WHERE {_GAP_SQL} = 100
"""


def implanted_at_age_at_site(spark: SparkSession, base_dir: str, days: int = 100,
                             site: int | str = 4) -> DataFrame:
    """:func:`implanted_at_age` at one clinic site (default catalog site 4)."""
    t = Tables(spark, base_dir)
    linked = link_pets(t.mascota, t.microchip)
    return linked.where(
        (_gap() == days) & (fold("veterinaria") == catalog_key(t.veterinaria_cat, site))
    ).select(*_age_columns(), F.col("veterinaria").alias("sede"), _gap().alias("dias_diferencia"))


IMPLANTED_AT_AGE_AT_SITE_SQL = f"""
SELECT m.nombre AS mascota, m.especie, m.raza, m.fecha_nacimiento, c.fecha_implantacion,
       c.veterinaria AS sede, {_GAP_SQL} AS dias_diferencia
FROM {_LINKED}
WHERE {_GAP_SQL} = 100
  AND {_k('c.veterinaria')} = (SELECT {_k('nombre')} FROM veterinaria_cat WHERE id = 4)
"""


def _age_range(t: Tables, lo: int, hi: int, site: int | str) -> DataFrame:
    linked = link_pets(t.mascota, t.microchip)
    return linked.where(
        _gap().between(lo, hi) & (fold("veterinaria") == catalog_key(t.veterinaria_cat, site))
    )


def implanted_in_age_range(spark: SparkSession, base_dir: str, lo: int = 95, hi: int = 105,
                           site: int | str = 1) -> DataFrame:
    """Linked pets implanted between ``lo`` and ``hi`` days after birth
    (inclusive) at one site (the registry's second benchmark query)."""
    t = Tables(spark, base_dir)
    return _age_range(t, lo, hi, site).select(
        *_age_columns(), "veterinaria", _gap().alias("dias_diferencia")
    )


IMPLANTED_IN_AGE_RANGE_SQL = f"""
SELECT m.nombre AS mascota, m.especie, m.raza, m.fecha_nacimiento, c.fecha_implantacion,
       c.veterinaria, {_GAP_SQL} AS dias_diferencia
FROM {_LINKED}
WHERE {_GAP_SQL} BETWEEN 95 AND 105
  AND {_k('c.veterinaria')} = (SELECT {_k('nombre')} FROM veterinaria_cat WHERE id = 1)
"""


def species_in_age_range(spark: SparkSession, base_dir: str, lo: int = 90, hi: int = 125,
                         site: int | str = 3, species: int | str = 2) -> DataFrame:
    """:func:`implanted_in_age_range` for one species."""
    t = Tables(spark, base_dir)
    return _age_range(t, lo, hi, site).where(
        fold("especie") == catalog_key(t.especie, species)
    ).select(*_age_columns(), "veterinaria", _gap().alias("dias_diferencia"))


SPECIES_IN_AGE_RANGE_SQL = f"""
SELECT m.nombre AS mascota, m.especie, m.raza, m.fecha_nacimiento, c.fecha_implantacion,
       c.veterinaria, {_GAP_SQL} AS dias_diferencia
FROM {_LINKED}
WHERE {_GAP_SQL} BETWEEN 90 AND 125
  AND {_k('c.veterinaria')} = (SELECT {_k('nombre')} FROM veterinaria_cat WHERE id = 3)
  AND {_k('m.especie')} = (SELECT {_k('nombre')} FROM especie WHERE id = 2)
"""


def multi_pet_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners with more than one pet (all pets count), largest first.

    Owner spellings equal ignoring case, accents and trailing spaces are one
    owner, labelled by the smallest spelling. The count is a partial
    (map-side) aggregate, so a hot owner costs one row per map task.
    """
    t = Tables(spark, base_dir)
    keyed = t.mascota.select(fold("duenio").alias("_owner"), "duenio")
    return (
        count_with_label(keyed, ["_owner"], "duenio", "duenio", "mascotas")
        .where(F.col("mascotas") > 1)
        .select("duenio", "mascotas")
        .orderBy(F.desc("mascotas"), "duenio")
    )


MULTI_PET_OWNERS_SQL = f"""
SELECT min(duenio) AS duenio, count(*) AS mascotas FROM mascota
GROUP BY {_k('duenio')} HAVING count(*) > 1
"""


def _initials(pets: DataFrame, letters: list[str]) -> DataFrame:
    initial = F.upper(F.substring("nombre", 1, 1))
    keys = [fold_literal(letter.upper()) for letter in letters]
    initials = pets.select(initial.alias("_ini")).where(fold("_ini").isin(keys))
    return (
        count_with_label(initials.withColumn("_key", fold("_ini")), ["_key"], "_ini",
                         "letra_inicial", "total_mascotas")
        .select("letra_inicial", "total_mascotas")
    )


def name_initial_count(spark: SparkSession, base_dir: str, letter: str = "K") -> DataFrame:
    """Pets whose name starts with ``letter`` (accented initials such as Ñ
    group with their base letter): one row, or none if no name matches."""
    return _initials(Tables(spark, base_dir).mascota, [letter])


NAME_INITIAL_COUNT_SQL = f"""
SELECT min(upper(left(nombre, 1))) AS letra_inicial, count(*) AS total_mascotas
FROM mascota WHERE {_k('upper(left(nombre, 1))')} = 'k'
GROUP BY {_k('upper(left(nombre, 1))')}
"""


def name_initials_count(spark: SparkSession, base_dir: str, letters: str = "BCD") -> DataFrame:
    """Pets per name initial, for each of ``letters`` that has names."""
    return _initials(Tables(spark, base_dir).mascota, list(letters))


NAME_INITIALS_COUNT_SQL = f"""
SELECT min(upper(left(nombre, 1))) AS letra_inicial, count(*) AS total_mascotas
FROM mascota WHERE {_k('upper(left(nombre, 1))')} IN ('b', 'c', 'd')
GROUP BY {_k('upper(left(nombre, 1))')}
"""


def pets_with_chip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, species and breed of every pet whose chip exists (a semi-join:
    each pet appears once, identical rows from different pets all appear)."""
    t = Tables(spark, base_dir)
    chips = t.microchip.select("id")
    pets = t.mascota
    return pets.join(chips, pets["microchip_id"] == chips["id"], "left_semi").select(
        "nombre", "especie", "raza"
    )


PETS_WITH_CHIP_SQL = """
SELECT nombre, especie, raza FROM mascota WHERE microchip_id IN (SELECT id FROM microchip)
"""


def recent_chips(spark: SparkSession, base_dir: str, days: int = 10,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Chips implanted on or after ``as_of - days``, with or without a pet."""
    cutoff = days_back(as_date(as_of), days)
    return (
        Tables(spark, base_dir).microchip
        .where(F.col("fecha_implantacion") >= F.lit(cutoff))
        .select("codigo", "fecha_implantacion", "veterinaria")
    )


RECENT_CHIPS_SQL = f"""
SELECT codigo, fecha_implantacion, veterinaria FROM microchip
WHERE fecha_implantacion >= CAST({_AS_OF} - INTERVAL 10 DAY AS DATE)
"""
