"""Data-quality profiles and dashboard counts over the whole registry.

Sites and species are free text on the core tables. These jobs map every
stored spelling to the catalog entry it means (equal ignoring case, accents
and trailing spaces), so unmatched spellings stand out, and count the
registry by catalog ids for dashboards.

Grouped counts aggregate first and map to catalog ids afterwards where
possible, so the catalog join sees one row per distinct spelling rather than
one per chip or pet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.text import fold
from chipreg.operators.registry import attach_catalog_id, link_pets
from chipreg.sources.tables import Tables

_K = "lower(strip_accents(rtrim({}, ' ')))"


def site_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored site spelling on chips (null is one value), the catalog
    site it means (null if none) and its chip count."""
    t = Tables(spark, base_dir)
    spellings = t.microchip.groupBy("veterinaria").agg(F.count(F.lit(1)).alias("chips"))
    return attach_catalog_id(spellings, "veterinaria", t.veterinaria_cat, "sede_id").select(
        "veterinaria", "sede_id", "chips")


SITE_SPELLING_VARIANTS_SQL = f"""
SELECT c.veterinaria, v.id AS sede_id, count(*) AS chips
FROM microchip c LEFT JOIN veterinaria_cat v ON {_K.format('v.nombre')} = {_K.format('c.veterinaria')}
GROUP BY c.veterinaria, v.id
"""


def species_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored species spelling on pets, the catalog species it means
    (null if none) and its pet count."""
    t = Tables(spark, base_dir)
    spellings = t.mascota.groupBy("especie").agg(F.count(F.lit(1)).alias("mascotas"))
    return attach_catalog_id(spellings, "especie", t.especie, "especie_id").select(
        "especie", "especie_id", "mascotas")


SPECIES_SPELLING_VARIANTS_SQL = f"""
SELECT m.especie, e.id AS especie_id, count(*) AS mascotas
FROM mascota m LEFT JOIN especie e ON {_K.format('e.nombre')} = {_K.format('m.especie')}
GROUP BY m.especie, e.id
"""


def owner_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners typed in at least two distinct ways: smallest spelling, number
    of spellings and pets of all spellings, most pets first.

    Two partial aggregates (per spelling, then per owner) instead of a
    distinct count, so a hot owner never gathers its rows in one task.
    """
    pets = Tables(spark, base_dir).mascota
    per_spelling = pets.groupBy(fold("duenio").alias("_owner"), "duenio").agg(
        F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("_owner")
        .agg(F.min("duenio").alias("duenio"), F.count(F.lit(1)).alias("variantes"),
             F.sum("_n").alias("mascotas"))
        .where(F.col("variantes") >= 2)
        .select("duenio", "variantes", "mascotas")
        .orderBy(F.desc("mascotas"), "duenio")
    )


OWNER_SPELLING_VARIANTS_SQL = f"""
SELECT min(duenio) AS duenio, count(DISTINCT duenio) AS variantes, count(*) AS mascotas
FROM mascota GROUP BY {_K.format('duenio')} HAVING count(DISTINCT duenio) >= 2
"""


def _gap() -> F.Column:
    return F.datediff("fecha_implantacion", "fecha_nacimiento")


def _dated_links(t: Tables) -> DataFrame:
    return link_pets(t.mascota, t.microchip).where(
        F.col("fecha_implantacion").isNotNull() & F.col("fecha_nacimiento").isNotNull())


def implant_age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked pets with both dates, counted by catalog species and age in
    days at implant (negative when implanted before birth)."""
    t = Tables(spark, base_dir)
    per_spelling = _dated_links(t).groupBy("especie", _gap().alias("dias_diferencia")).agg(
        F.count(F.lit(1)).alias("_n"))
    mapped = attach_catalog_id(per_spelling, "especie", t.especie, "especie_id")
    return mapped.groupBy("especie_id", "dias_diferencia").agg(F.sum("_n").alias("mascotas"))


_LINKED = "mascota m JOIN microchip c ON m.microchip_id = c.id"
_GAP = "CAST(date_diff('day', m.fecha_nacimiento, c.fecha_implantacion) AS INTEGER)"

IMPLANT_AGE_HISTOGRAM_SQL = f"""
SELECT e.id AS especie_id, {_GAP} AS dias_diferencia, count(*) AS mascotas
FROM {_LINKED} LEFT JOIN especie e ON {_K.format('e.nombre')} = {_K.format('m.especie')}
WHERE c.fecha_implantacion IS NOT NULL AND m.fecha_nacimiento IS NOT NULL
GROUP BY 1, 2
"""


def implant_age_out_of_range(spark: SparkSession, base_dir: str, lo: int = 60,
                             hi: int = 259) -> DataFrame:
    """Linked pets implanted outside ``[lo, hi]`` days of age, with the
    reason: before birth, too young, or late."""
    t = Tables(spark, base_dir)
    gap = _gap()
    return _dated_links(t).where((gap < lo) | (gap > hi)).select(
        "pet_id", "chip_id", gap.alias("dias_diferencia"),
        F.when(gap < 0, "antes_de_nacer").when(gap < lo, "joven").otherwise("tardio")
        .alias("motivo"),
    )


IMPLANT_AGE_OUT_OF_RANGE_SQL = f"""
SELECT m.id AS pet_id, c.id AS chip_id, {_GAP} AS dias_diferencia,
       CASE WHEN {_GAP} < 0 THEN 'antes_de_nacer' WHEN {_GAP} < 60 THEN 'joven'
            ELSE 'tardio' END AS motivo
FROM {_LINKED}
WHERE c.fecha_implantacion IS NOT NULL AND m.fecha_nacimiento IS NOT NULL
  AND ({_GAP} < 60 OR {_GAP} > 259)
"""


def site_daily_implants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chips implanted per catalog site and day, assigned or not."""
    t = Tables(spark, base_dir)
    per_spelling = (t.microchip.where(F.col("fecha_implantacion").isNotNull())
                    .groupBy("veterinaria", "fecha_implantacion")
                    .agg(F.count(F.lit(1)).alias("_n")))
    mapped = attach_catalog_id(per_spelling, "veterinaria", t.veterinaria_cat, "sede_id")
    return mapped.groupBy("sede_id", "fecha_implantacion").agg(F.sum("_n").alias("chips"))


SITE_DAILY_IMPLANTS_SQL = f"""
SELECT v.id AS sede_id, c.fecha_implantacion, count(*) AS chips
FROM microchip c LEFT JOIN veterinaria_cat v ON {_K.format('v.nombre')} = {_K.format('c.veterinaria')}
WHERE c.fecha_implantacion IS NOT NULL GROUP BY 1, 2
"""


def monthly_implants_by_site_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked pets with an implant date per implant month, catalog site and
    catalog species (null ids for unmatched spellings)."""
    t = Tables(spark, base_dir)
    linked = link_pets(t.mascota, t.microchip).where(F.col("fecha_implantacion").isNotNull())
    per_spelling = linked.groupBy(
        F.trunc("fecha_implantacion", "month").alias("mes"), "veterinaria", "especie"
    ).agg(F.count(F.lit(1)).alias("_n"))
    mapped = attach_catalog_id(
        attach_catalog_id(per_spelling, "veterinaria", t.veterinaria_cat, "sede_id"),
        "especie", t.especie, "especie_id")
    return mapped.groupBy("mes", "sede_id", "especie_id").agg(F.sum("_n").alias("mascotas"))


MONTHLY_IMPLANTS_BY_SITE_SPECIES_SQL = f"""
SELECT CAST(date_trunc('month', c.fecha_implantacion) AS DATE) AS mes, v.id AS sede_id,
       e.id AS especie_id, count(*) AS mascotas
FROM {_LINKED}
LEFT JOIN veterinaria_cat v ON {_K.format('v.nombre')} = {_K.format('c.veterinaria')}
LEFT JOIN especie e ON {_K.format('e.nombre')} = {_K.format('m.especie')}
WHERE c.fecha_implantacion IS NOT NULL GROUP BY 1, 2, 3
"""


def unassigned_chips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chips no pet points at (reserved stock)."""
    t = Tables(spark, base_dir)
    links = t.mascota.select(F.col("microchip_id").alias("id")).where(F.col("id").isNotNull())
    return t.microchip.join(links, "id", "left_anti").select(
        "id", "codigo", "fecha_implantacion", "veterinaria", "eliminado")


UNASSIGNED_CHIPS_SQL = """
SELECT id, codigo, fecha_implantacion, veterinaria, eliminado FROM microchip
WHERE id NOT IN (SELECT microchip_id FROM mascota WHERE microchip_id IS NOT NULL)
"""


def pick_distinct_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two different pets that both have a chip (the two lowest pet ids):
    one row, or none when fewer than two pets have a chip.

    The two rows come from a top-2 (each task keeps its two lowest ids), so
    no pair enumeration or full sort happens.
    """
    chipped = Tables(spark, base_dir).mascota.where(F.col("microchip_id").isNotNull())
    two = chipped.select("id", "microchip_id").orderBy("id").limit(2)
    return two.agg(
        F.min("id").alias("mascotaA"), F.min_by("microchip_id", "id").alias("chipA"),
        F.max("id").alias("mascotaB"), F.max_by("microchip_id", "id").alias("chipB"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == 2).drop("_n")


PICK_DISTINCT_PAIR_SQL = """
WITH two AS (SELECT id, microchip_id FROM mascota WHERE microchip_id IS NOT NULL
             ORDER BY id LIMIT 2)
SELECT min(id) AS "mascotaA", arg_min(microchip_id, id) AS "chipA",
       max(id) AS "mascotaB", arg_max(microchip_id, id) AS "chipB"
FROM two HAVING count(*) = 2
"""


# Registered chip code formats: 'CHIP-<site tag>-<10 digits>' or 15 digits.
CODE_FORMAT = r"^(?i:CHIP)-[A-Za-z0-9]+-[0-9]{10}$|^[0-9]{15}$"


def chip_code_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chip codes, stored or arriving in the intake batch, that follow
    neither registered format: ``tabla``, ``fila`` (the chip id for stored
    chips), ``codigo``. Null codes are left to the required-value check."""
    t = Tables(spark, base_dir)
    bad = ~F.col("codigo").rlike(CODE_FORMAT)
    stored = t.microchip.where(bad).select(
        F.lit("microchip").alias("tabla"), F.col("id").alias("fila"), "codigo")
    arriving = t.chip_intake.dropDuplicates(["fila"]).where(bad).select(
        F.lit("chip_intake").alias("tabla"), "fila", "codigo")
    return stored.unionByName(arriving)


CHIP_CODE_FORMAT_CHECK_SQL = """
SELECT 'microchip' AS tabla, id AS fila, codigo FROM microchip
WHERE NOT regexp_full_match(codigo, '[Cc][Hh][Ii][Pp]-[A-Za-z0-9]+-[0-9]{10}|[0-9]{15}')
UNION ALL
SELECT DISTINCT 'chip_intake', fila, codigo FROM chip_intake
WHERE NOT regexp_full_match(codigo, '[Cc][Hh][Ii][Pp]-[A-Za-z0-9]+-[0-9]{10}|[0-9]{15}')
"""


def reserved_stock_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chips no pet points at, counted per catalog site and implant month
    (null month for undated chips): the reserved stock each clinic holds."""
    t = Tables(spark, base_dir)
    links = t.mascota.select(F.col("microchip_id").alias("id")).where(F.col("id").isNotNull())
    reserved = t.microchip.join(links, "id", "left_anti")
    per_spelling = reserved.groupBy(
        "veterinaria", F.trunc("fecha_implantacion", "month").alias("mes")
    ).agg(F.count(F.lit(1)).alias("_n"))
    mapped = attach_catalog_id(per_spelling, "veterinaria", t.veterinaria_cat, "sede_id")
    return mapped.groupBy("sede_id", "mes").agg(F.sum("_n").alias("chips"))


RESERVED_STOCK_BY_SITE_SQL = f"""
SELECT v.id AS sede_id, CAST(date_trunc('month', c.fecha_implantacion) AS DATE) AS mes,
       count(*) AS chips
FROM microchip c
LEFT JOIN veterinaria_cat v ON {_K.format('v.nombre')} = {_K.format('c.veterinaria')}
WHERE c.id NOT IN (SELECT microchip_id FROM mascota WHERE microchip_id IS NOT NULL)
GROUP BY 1, 2
"""
