"""Bulk integrity checks of intake batches and stored registry tables.

The registry's schema rules (required values, unique keys, links to existing
rows, flag domain, text lengths, no future dates) are checked set-wise, each
violation reported with the error code the source database raised:
1048 null, 1062 duplicate key, 1452 missing parent, 3819 check constraint,
1406 value too long, 1644 future date.

Row rules are evaluated in one pass: every row explodes into the list of the
rules it breaks. Key clashes compare each row's key with the lowest row of
its key group through a grouped minimum (a map-side partial aggregate) joined
back, so a key shared by many rows is never gathered into one task.

Intake batches may hold delivered copies of a row (same ``fila``); each
``fila`` counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold
from chipreg.operators.registry import distinct_rows
from chipreg.sources import schemas as S
from chipreg.sources.tables import Tables

# Rule labels of the stored-table audit, in the registry's numbering:
# required value, unique key, existing parent, flag domain, text length,
# no future date.
RULE_NOT_NULL = "C1"
RULE_UNIQUE = "C2"
RULE_PARENT = "C3"
RULE_DOMAIN = "C4"
RULE_LENGTH = "C5"
RULE_NOT_FUTURE = "C6"


def violations(df: DataFrame, key_cols: list[str], rules: list[tuple[str, str, int, Column]],
               extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (row, rule broken): ``key_cols``, ``columna``, ``regla``,
    ``error_code`` and any ``extra`` per-rule values (struct fields).

    ``rules`` holds ``(columna, regla, error_code, broken)`` where ``broken``
    is a boolean column (null counts as not broken).
    """
    extra = extra or {}
    items = []
    for columna, regla, code, broken in rules:
        fields = [F.lit(columna).alias("columna"), F.lit(regla).alias("regla"),
                  F.lit(code).cast("int").alias("error_code"),
                  F.coalesce(broken, F.lit(False)).alias("_broken")]
        for name, value_of in extra.items():
            fields.append(value_of(columna).alias(name) if callable(value_of) else value_of.alias(name))
        items.append(F.struct(*fields))
    any_broken = F.lit(False)
    for _, _, _, broken in rules:
        any_broken = any_broken | F.coalesce(broken, F.lit(False))
    # Most rows break no rule: keep only rows breaking one before exploding.
    exploded = df.where(any_broken).select(*key_cols, F.explode(F.array(*items)).alias("_v"))
    return exploded.where(F.col("_v._broken")).select(
        *key_cols, "_v.columna", "_v.regla", "_v.error_code",
        *[F.col(f"_v.{name}").alias(name) for name in extra],
    )


def required_rules(cols) -> list[tuple[str, str, int, Column]]:
    return [(c, RULE_NOT_NULL, S.ERR_NOT_NULL, F.col(c).isNull()) for c in cols]


def length_rules(limits: dict[str, int]) -> list[tuple[str, str, int, Column]]:
    return [(c, RULE_LENGTH, S.ERR_TOO_LONG, F.length(c) > n) for c, n in limits.items()]


def later_duplicates(df: DataFrame, row_col: str, key: Column) -> DataFrame:
    """Rows whose non-null ``key`` equals the key of a lower ``row_col``
    (the lowest row of each key group is not returned). Only repeated keys
    reach the join, usually few."""
    keyed = df.withColumn("_key", key).where(F.col("_key").isNotNull())
    first = (keyed.groupBy("_key").agg(F.min(row_col).alias("_first"), F.count("*").alias("_rows"))
             .where("_rows > 1").drop("_rows"))
    return keyed.join(first, "_key").where(F.col(row_col) > F.col("_first")).drop("_first")


# --- intake checks -----------------------------------------------------------------

def _intakes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return distinct_rows(t.chip_intake, "fila"), distinct_rows(t.pet_intake, "fila")


def check_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake rows with a null in a required column (1048); blank strings pass."""
    chips, pets = _intakes(spark, base_dir)
    out = []
    for name, df, cols in (("chip_intake", chips, S.CHIP_REQUIRED), ("pet_intake", pets, S.PET_REQUIRED)):
        v = violations(df, ["fila"], required_rules(cols))
        out.append(v.select(F.lit(name).alias("tabla"), "fila", "columna", "error_code"))
    return out[0].unionByName(out[1])


CHECK_REQUIRED_VALUES_SQL = """
WITH c AS (SELECT DISTINCT fila, eliminado, codigo FROM chip_intake),
p AS (SELECT DISTINCT fila, eliminado, nombre, especie, duenio FROM pet_intake)
SELECT 'chip_intake' AS tabla, fila, 'eliminado' AS columna, 1048 AS error_code
FROM c WHERE eliminado IS NULL
UNION ALL SELECT 'chip_intake', fila, 'codigo', 1048 FROM c WHERE codigo IS NULL
UNION ALL SELECT 'pet_intake', fila, 'eliminado', 1048 FROM p WHERE eliminado IS NULL
UNION ALL SELECT 'pet_intake', fila, 'nombre', 1048 FROM p WHERE nombre IS NULL
UNION ALL SELECT 'pet_intake', fila, 'especie', 1048 FROM p WHERE especie IS NULL
UNION ALL SELECT 'pet_intake', fila, 'duenio', 1048 FROM p WHERE duenio IS NULL
"""


def check_code_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake chip codes equal (ignoring case, accents and trailing spaces) to
    a registered code ('existing') or else to the code of a lower batch row
    ('batch'); null codes never clash (1062)."""
    t = Tables(spark, base_dir)
    chips = t.chip_intake.select("fila", "codigo").distinct()
    registered = t.microchip.select(fold("codigo").alias("_key"))
    keyed = chips.withColumn("_key", fold("codigo"))
    existing = keyed.join(registered, "_key", "left_semi")
    fresh = keyed.join(registered, "_key", "left_anti")
    batch = later_duplicates(fresh.drop("_key"), "fila", fold("codigo"))
    return (
        existing.select("fila", "codigo", F.lit("existing").alias("choque"))
        .unionByName(batch.select("fila", "codigo", F.lit("batch").alias("choque")))
        .withColumn("error_code", F.lit(S.ERR_DUPLICATE))
    )


_FOLD_CODE = "lower(strip_accents(rtrim(codigo, ' ')))"

CHECK_CODE_UNIQUE_SQL = f"""
WITH b AS (SELECT DISTINCT fila, codigo, {_FOLD_CODE} AS k FROM chip_intake WHERE codigo IS NOT NULL),
reg AS (SELECT DISTINCT {_FOLD_CODE} AS k FROM microchip),
fresh AS (SELECT * FROM b WHERE k NOT IN (SELECT k FROM reg))
SELECT fila, codigo, 'existing' AS choque, 1062 AS error_code FROM b WHERE k IN (SELECT k FROM reg)
UNION ALL
SELECT fila, codigo, 'batch', 1062 FROM fresh f
WHERE fila > (SELECT min(fila) FROM fresh g WHERE g.k = f.k)
"""


def check_chip_link_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake pets whose chip is already linked to a registered pet
    ('existing') or else to a lower batch row ('batch'); null chips pass (1062)."""
    t = Tables(spark, base_dir)
    pets = t.pet_intake.select("fila", "microchip_id").where(F.col("microchip_id").isNotNull()).distinct()
    linked = t.mascota.select("microchip_id").where(F.col("microchip_id").isNotNull())
    existing = pets.join(linked, "microchip_id", "left_semi")
    fresh = pets.join(linked, "microchip_id", "left_anti")
    batch = later_duplicates(fresh, "fila", F.col("microchip_id"))
    return (
        existing.select("fila", "microchip_id", F.lit("existing").alias("choque"))
        .unionByName(batch.select("fila", "microchip_id", F.lit("batch").alias("choque")))
        .withColumn("error_code", F.lit(S.ERR_DUPLICATE))
    )


CHECK_CHIP_LINK_UNIQUE_SQL = """
WITH b AS (SELECT DISTINCT fila, microchip_id FROM pet_intake WHERE microchip_id IS NOT NULL),
reg AS (SELECT DISTINCT microchip_id FROM mascota WHERE microchip_id IS NOT NULL),
fresh AS (SELECT * FROM b WHERE microchip_id NOT IN (SELECT microchip_id FROM reg))
SELECT fila, microchip_id, 'existing' AS choque, 1062 AS error_code FROM b
WHERE microchip_id IN (SELECT microchip_id FROM reg)
UNION ALL
SELECT fila, microchip_id, 'batch', 1062 FROM fresh f
WHERE fila > (SELECT min(fila) FROM fresh g WHERE g.microchip_id = f.microchip_id)
"""


def check_chip_link_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake pets whose non-null chip id is no chip in the registry (1452)."""
    t = Tables(spark, base_dir)
    pets = t.pet_intake.select("fila", "microchip_id").where(F.col("microchip_id").isNotNull()).distinct()
    chips = t.microchip.select(F.col("id").alias("microchip_id"))
    return pets.join(chips, "microchip_id", "left_anti").select(
        "fila", "microchip_id", F.lit(S.ERR_NO_PARENT).alias("error_code")
    )


CHECK_CHIP_LINK_EXISTS_SQL = """
SELECT DISTINCT fila, microchip_id, 1452 AS error_code FROM pet_intake
WHERE microchip_id IS NOT NULL AND microchip_id NOT IN (SELECT id FROM microchip)
"""


def check_breed_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breeds whose species id is not in the species catalog (1452)."""
    t = Tables(spark, base_dir)
    species = t.especie.select(F.col("id").alias("especie_id"))
    return t.raza.join(species, "especie_id", "left_anti").select(
        "id", "especie_id", F.lit(S.ERR_NO_PARENT).alias("error_code")
    )


CHECK_BREED_SPECIES_SQL = """
SELECT id, especie_id, 1452 AS error_code FROM raza
WHERE especie_id NOT IN (SELECT id FROM especie)
"""


def check_flag_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake chips whose flag is not null and not 0 or 1 (3819). Pets carry
    no such check."""
    chips, _ = _intakes(spark, base_dir)
    return chips.where(~F.col("eliminado").isin(0, 1)).select(
        "fila", "eliminado", F.lit(S.ERR_CHECK).alias("error_code")
    )


CHECK_FLAG_DOMAIN_SQL = """
SELECT DISTINCT fila, eliminado, 3819 AS error_code FROM chip_intake
WHERE eliminado NOT IN (0, 1)
"""


def check_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake text values longer than their column's limit in characters
    (trailing spaces count), with the length found (1406)."""
    chips, pets = _intakes(spark, base_dir)
    out = []
    for name, df, limits in (("chip_intake", chips, S.CHIP_TEXT_LIMITS),
                             ("pet_intake", pets, S.PET_TEXT_LIMITS)):
        v = violations(df, ["fila"], length_rules(limits),
                       extra={"largo": lambda c, df=df: F.length(F.col(c)).cast("int")})
        out.append(v.select(F.lit(name).alias("tabla"), "fila", "columna", "largo", "error_code"))
    return out[0].unionByName(out[1])


def _length_sql(table: str, limits: dict[str, int]) -> str:
    parts = [
        f"SELECT DISTINCT '{table}' AS tabla, fila, '{c}' AS columna, "
        f"CAST(length({c}) AS INTEGER) AS largo, 1406 AS error_code FROM {table} "
        f"WHERE length({c}) > {n}"
        for c, n in limits.items()
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_TEXT_LENGTHS_SQL = (
    _length_sql("chip_intake", S.CHIP_TEXT_LIMITS) + "\nUNION ALL\n"
    + _length_sql("pet_intake", S.PET_TEXT_LIMITS)
)


def check_dates_not_future(spark: SparkSession, base_dir: str,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """Intake implant dates and birth dates after ``as_of`` (1644); null and
    ``as_of`` itself pass."""
    as_of = as_date(as_of)
    chips, pets = _intakes(spark, base_dir)
    out = []
    for name, df, col in (("chip_intake", chips, "fecha_implantacion"),
                          ("pet_intake", pets, "fecha_nacimiento")):
        out.append(df.where(F.col(col) > F.lit(as_of)).select(
            F.lit(name).alias("tabla"), "fila", F.lit(col).alias("columna"),
            F.col(col).alias("fecha"), F.lit(S.ERR_FUTURE_DATE).alias("error_code"),
        ))
    return out[0].unionByName(out[1])


CHECK_DATES_NOT_FUTURE_SQL = """
SELECT DISTINCT 'chip_intake' AS tabla, fila, 'fecha_implantacion' AS columna,
       fecha_implantacion AS fecha, 1644 AS error_code
FROM chip_intake WHERE fecha_implantacion > DATE '2026-12-31'
UNION ALL
SELECT DISTINCT 'pet_intake', fila, 'fecha_nacimiento', fecha_nacimiento, 1644
FROM pet_intake WHERE fecha_nacimiento > DATE '2026-12-31'
"""


def intake_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake ``fila`` values delivered more than once: copies and the number
    of distinct row values among them (every column compared, nulls equal)."""
    t = Tables(spark, base_dir)
    out = []
    for name, df in (("chip_intake", t.chip_intake), ("pet_intake", t.pet_intake)):
        # Distinct whole rows per fila, then count per fila: both are partial
        # aggregates, so a fila delivered many times costs one row per task.
        per_value = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        out.append(
            per_value.groupBy("fila")
            .agg(F.sum("_n").alias("copias"), F.count(F.lit(1)).alias("distintas"))
            .where(F.col("copias") > 1)
            .select(F.lit(name).alias("tabla"), "fila", "copias", "distintas")
        )
    return out[0].unionByName(out[1])


INTAKE_REPEATED_ROWS_SQL = """
SELECT 'chip_intake' AS tabla, fila, sum(n) AS copias, count(*) AS distintas FROM (
  SELECT fila, count(*) AS n FROM chip_intake GROUP BY ALL
) GROUP BY fila HAVING sum(n) > 1
UNION ALL
SELECT 'pet_intake', fila, sum(n), count(*) FROM (
  SELECT fila, count(*) AS n FROM pet_intake GROUP BY ALL
) GROUP BY fila HAVING sum(n) > 1
"""


# --- stored-table audit --------------------------------------------------------------

def audit_tables(chips: DataFrame, pets: DataFrame, as_of: dt.date) -> DataFrame:
    """Every schema rule over stored chips and pets: ``tabla, id, columna,
    regla, error_code``, one row per violating row, column and rule."""
    chip_rows = violations(
        chips, ["id"],
        required_rules(S.CHIP_REQUIRED)
        + [("eliminado", RULE_DOMAIN, S.ERR_CHECK, ~F.col("eliminado").isin(0, 1))]
        + length_rules(S.CHIP_TEXT_LIMITS)
        + [("fecha_implantacion", RULE_NOT_FUTURE, S.ERR_FUTURE_DATE,
            F.col("fecha_implantacion") > F.lit(as_of))],
    )
    pet_rows = violations(
        pets, ["id"],
        required_rules(S.PET_REQUIRED)
        + length_rules(S.PET_TEXT_LIMITS)
        + [("fecha_nacimiento", RULE_NOT_FUTURE, S.ERR_FUTURE_DATE,
            F.col("fecha_nacimiento") > F.lit(as_of))],
    )
    code_dups = later_duplicates(chips.select("id", "codigo"), "id", fold("codigo")).select(
        "id", F.lit("codigo").alias("columna"), F.lit(RULE_UNIQUE).alias("regla"),
        F.lit(S.ERR_DUPLICATE).alias("error_code"))
    link_dups = later_duplicates(pets.select("id", "microchip_id"), "id",
                                 F.col("microchip_id")).select(
        "id", F.lit("microchip_id").alias("columna"), F.lit(RULE_UNIQUE).alias("regla"),
        F.lit(S.ERR_DUPLICATE).alias("error_code"))
    chip_ids = chips.select(F.col("id").alias("microchip_id"))
    orphans = (
        pets.select("id", "microchip_id").where(F.col("microchip_id").isNotNull())
        .join(chip_ids, "microchip_id", "left_anti")
        .select("id", F.lit("microchip_id").alias("columna"), F.lit(RULE_PARENT).alias("regla"),
                F.lit(S.ERR_NO_PARENT).alias("error_code"))
    )
    chip_all = chip_rows.unionByName(code_dups).withColumn("tabla", F.lit("microchip"))
    pet_all = pet_rows.unionByName(link_dups).unionByName(orphans).withColumn("tabla", F.lit("mascota"))
    return chip_all.unionByName(pet_all).select(
        "tabla", "id", "columna", "regla", F.col("error_code").cast("int"))


def registry_integrity_audit(spark: SparkSession, base_dir: str,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Checks the stored ``microchip`` and ``mascota`` tables against every
    schema rule; empty when the registry is clean."""
    t = Tables(spark, base_dir)
    return audit_tables(t.microchip, t.mascota, as_date(as_of))


REGISTRY_INTEGRITY_AUDIT_SQL = """
WITH cv AS (
  SELECT id, c AS columna, r AS regla, e AS error_code FROM (
    SELECT id, 'eliminado' c, 'C1' r, 1048 e FROM microchip WHERE eliminado IS NULL
    UNION ALL SELECT id, 'codigo', 'C1', 1048 FROM microchip WHERE codigo IS NULL
    UNION ALL SELECT id, 'eliminado', 'C4', 3819 FROM microchip WHERE eliminado NOT IN (0, 1)
    UNION ALL SELECT id, 'codigo', 'C5', 1406 FROM microchip WHERE length(codigo) > 25
    UNION ALL SELECT id, 'veterinaria', 'C5', 1406 FROM microchip WHERE length(veterinaria) > 120
    UNION ALL SELECT id, 'observaciones', 'C5', 1406 FROM microchip WHERE length(observaciones) > 255
    UNION ALL SELECT id, 'fecha_implantacion', 'C6', 1644 FROM microchip
      WHERE fecha_implantacion > DATE '2026-12-31'
    UNION ALL SELECT id, 'codigo', 'C2', 1062 FROM (
      SELECT id, min(id) OVER (PARTITION BY lower(strip_accents(rtrim(codigo, ' ')))) AS f
      FROM microchip WHERE codigo IS NOT NULL) WHERE id > f
  )
),
pv AS (
  SELECT id, c AS columna, r AS regla, e AS error_code FROM (
    SELECT id, 'eliminado' c, 'C1' r, 1048 e FROM mascota WHERE eliminado IS NULL
    UNION ALL SELECT id, 'nombre', 'C1', 1048 FROM mascota WHERE nombre IS NULL
    UNION ALL SELECT id, 'especie', 'C1', 1048 FROM mascota WHERE especie IS NULL
    UNION ALL SELECT id, 'duenio', 'C1', 1048 FROM mascota WHERE duenio IS NULL
    UNION ALL SELECT id, 'nombre', 'C5', 1406 FROM mascota WHERE length(nombre) > 60
    UNION ALL SELECT id, 'especie', 'C5', 1406 FROM mascota WHERE length(especie) > 30
    UNION ALL SELECT id, 'raza', 'C5', 1406 FROM mascota WHERE length(raza) > 60
    UNION ALL SELECT id, 'duenio', 'C5', 1406 FROM mascota WHERE length(duenio) > 120
    UNION ALL SELECT id, 'fecha_nacimiento', 'C6', 1644 FROM mascota
      WHERE fecha_nacimiento > DATE '2026-12-31'
    UNION ALL SELECT id, 'microchip_id', 'C2', 1062 FROM (
      SELECT id, min(id) OVER (PARTITION BY microchip_id) AS f
      FROM mascota WHERE microchip_id IS NOT NULL) WHERE id > f
    UNION ALL SELECT id, 'microchip_id', 'C3', 1452 FROM mascota
      WHERE microchip_id IS NOT NULL AND microchip_id NOT IN (SELECT id FROM microchip)
  )
)
SELECT 'microchip' AS tabla, id, columna, regla, CAST(error_code AS INTEGER) AS error_code FROM cv
UNION ALL
SELECT 'mascota', id, columna, regla, CAST(error_code AS INTEGER) FROM pv
"""
