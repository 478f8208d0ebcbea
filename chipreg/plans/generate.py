"""Deterministic bulk generation of registry rows from the catalogs.

The bulk load is a pure function of the row number ``n``, a code tag and the
run date: no randomness, so any ``n`` can be generated on any task. Rows come
from ``spark.range`` (split across tasks with no shuffle); catalog values are
looked up cyclically (``1 + (n - 1) mod size``) through a broadcast join of
the catalog, whose row count is checked first (an empty catalog is an error).

* :func:`bulk_load_registry` - N linked chips and pets, validated and written.
* :func:`breed_with_species` - the breed/species lookup the load draws from.
* :func:`chip_batch_numbering` - dense numbering of one code batch by id.
* :func:`generate_pets_for_batch` - one stand-in pet per chip of a batch.
* :func:`registry_full_build` - catalogs, load, checks and view publication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold, fold_literal, zero_pad
from chipreg.operators.numbering import dense_number
from chipreg.plans.integrity import audit_tables
from chipreg.sources.tables import Tables, read_table
from chipreg.sources.warehouse import append_batch, job_dir, run_key, write_table

CATALOGS = ("especie", "raza", "veterinaria_cat", "cat_nombre_mascota", "cat_nombre")
CODE_DIGITS = 6
# Catalogs up to this many rows (counted first) are broadcast to the lookups.
MAX_BROADCAST_ROWS = 100_000


class EmptyCatalog(ValueError):
    """Raised when a catalog the generator draws from has no rows."""


class InvalidRows(ValueError):
    """Raised when generated rows break a registry rule; nothing is written."""


PET_CATALOGS = ("especie", "raza", "cat_nombre_mascota", "cat_nombre")


def catalog_sizes(t: Tables, names: tuple[str, ...]) -> dict[str, int]:
    """Row counts of the catalogs (fixed-size lookups); empty ones raise."""
    sizes = {}
    for name in names:
        sizes[name] = getattr(t, name).count()
        if sizes[name] == 0:
            raise EmptyCatalog(f"catalog {name} is empty")
    return sizes


def breed_lookup(t: Tables) -> DataFrame:
    """Breeds with their species name: ``id_raza, id_especie, especie_txt,
    raza_txt``; breeds whose species is missing are left out."""
    breeds, species = t.raza, t.especie
    return breeds.join(species, breeds["especie_id"] == species["id"]).select(
        breeds["id"].alias("id_raza"), species["id"].alias("id_especie"),
        species["nombre"].alias("especie_txt"), breeds["nombre"].alias("raza_txt"))


def breed_with_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """The breed/species lookup (one row per breed with an existing species)."""
    return breed_lookup(Tables(spark, base_dir))


BREED_WITH_SPECIES_SQL = """
SELECT r.id AS id_raza, e.id AS id_especie, e.nombre AS especie_txt, r.nombre AS raza_txt
FROM raza r JOIN especie e ON r.especie_id = e.id
"""


def cyclic_lookup(df: DataFrame, key: Column, catalog: DataFrame, id_col: str,
                  values: dict[str, str], size: int) -> DataFrame:
    """Left-joins a catalog of ``size`` rows on ``id == key`` (a miss gives
    nulls), adding ``values`` (catalog column -> output name). The catalog is
    broadcast only when its counted size is within ``MAX_BROADCAST_ROWS``;
    a larger one is left to the planner's join choice."""
    lookup = catalog.select(F.col(id_col).cast("long").alias("_cid"),
                            *[F.col(c).alias(o) for c, o in values.items()])
    if size <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    return df.withColumn("_ckey", key.cast("long")).join(
        lookup, F.col("_ckey") == F.col("_cid"), "left").drop("_ckey", "_cid")


def _cycle(n: Column, size: int, offset: int = -1) -> Column:
    return F.lit(1) + F.pmod(n + F.lit(offset), F.lit(size))


def pet_columns(rows: DataFrame, rn: Column, t: Tables, sizes: dict[str, int],
                as_of: dt.date) -> DataFrame:
    """Adds the load's pet columns for row number ``rn``: name, species and
    breed (same breed id), birth date and owner."""
    with_name = cyclic_lookup(rows, _cycle(rn, sizes["cat_nombre_mascota"]), t.cat_nombre_mascota,
                              "id", {"nombre": "nombre"}, sizes["cat_nombre_mascota"])
    with_breed = cyclic_lookup(with_name, _cycle(rn, sizes["raza"]), breed_lookup(t), "id_raza",
                               {"especie_txt": "especie", "raza_txt": "raza"}, sizes["raza"])
    with_owner = cyclic_lookup(with_breed, _cycle(rn, sizes["cat_nombre"], 0), t.cat_nombre, "id",
                               {"nombre": "_owner_first"}, sizes["cat_nombre"])
    return with_owner.withColumn(
        "fecha_nacimiento",
        F.date_add(F.lit(as_of), (F.lit(-3650) + F.pmod(rn, F.lit(3650))).cast("int")),
    ).withColumn(
        "duenio",
        F.concat(F.col("_owner_first"), F.lit(" Apellido"), zero_pad(rn, CODE_DIGITS)),
    ).drop("_owner_first")


def generate_registry(t: Tables, rows: int, tag: str, as_of: dt.date) -> DataFrame:
    """The bulk load's N wide rows (chip and pet columns keyed by ``n``)."""
    sizes = catalog_sizes(t, (*PET_CATALOGS, "veterinaria_cat"))
    n = F.col("n")
    seq = t.spark.range(1, rows + 1).select(F.col("id").alias("n"))
    shift = (F.lit(-3650) + F.pmod(n, F.lit(3650)) + F.lit(60) + F.pmod(n, F.lit(200))).cast("int")
    chips = seq.select(
        "n",
        F.concat(F.lit(f"CHIP-{tag}-"), zero_pad(n, CODE_DIGITS)).alias("codigo"),
        F.least(F.lit(as_of), F.date_add(F.lit(as_of), shift)).alias("fecha_implantacion"),
        F.when(F.pmod(n, F.lit(200)) == 0, F.concat(F.lit("Control masivo"), n.cast("string")))
        .alias("observaciones"),
    )
    chips = cyclic_lookup(chips, _cycle(n, sizes["veterinaria_cat"]), t.veterinaria_cat, "id",
                          {"nombre": "veterinaria"}, sizes["veterinaria_cat"])
    wide = pet_columns(chips, n, t, sizes, as_of)
    return wide.select(
        "n", "codigo", "fecha_implantacion", "veterinaria", "observaciones", "nombre", "especie",
        "raza", "fecha_nacimiento", "duenio", F.lit(0).cast("byte").alias("eliminado"))


def _pad_sql(expr: str) -> str:
    return (f"CASE WHEN length(CAST({expr} AS VARCHAR)) >= {CODE_DIGITS} THEN CAST({expr} AS VARCHAR) "
            f"ELSE lpad(CAST({expr} AS VARCHAR), {CODE_DIGITS}, '0') END")


BULK_LOAD_REGISTRY_SQL = f"""
WITH s AS (SELECT range AS n FROM range(1, 200001)),
sz AS (SELECT (SELECT count(*) FROM veterinaria_cat) AS v, (SELECT count(*) FROM cat_nombre_mascota) AS p,
              (SELECT count(*) FROM raza) AS r, (SELECT count(*) FROM cat_nombre) AS f),
br AS (SELECT r.id, e.nombre AS especie, r.nombre AS raza FROM raza r JOIN especie e
       ON r.especie_id = e.id)
SELECT s.n, 'CHIP-CAAT1-' || {_pad_sql('s.n')} AS codigo,
       least(DATE '2026-12-31',
             CAST(DATE '2026-12-31' + CAST(-3650 + s.n % 3650 + 60 + s.n % 200 AS INTEGER) AS DATE))
           AS fecha_implantacion,
       v.nombre AS veterinaria,
       CASE WHEN s.n % 200 = 0 THEN 'Control masivo' || CAST(s.n AS VARCHAR) END AS observaciones,
       pn.nombre, br.especie, br.raza,
       CAST(DATE '2026-12-31' + CAST(-3650 + s.n % 3650 AS INTEGER) AS DATE) AS fecha_nacimiento,
       o.nombre || ' Apellido' || {_pad_sql('s.n')} AS duenio,
       CAST(0 AS TINYINT) AS eliminado
FROM s, sz
LEFT JOIN veterinaria_cat v ON v.id = 1 + (s.n - 1) % sz.v
LEFT JOIN cat_nombre_mascota pn ON pn.id = 1 + (s.n - 1) % sz.p
LEFT JOIN br ON br.id = 1 + (s.n - 1) % sz.r
LEFT JOIN cat_nombre o ON o.id = 1 + s.n % sz.f
"""


def split_registry(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(microchip, mascota) of wide generated rows, linked one-to-one."""
    chips = wide.select(F.col("n").alias("id"), "eliminado", "codigo", "fecha_implantacion",
                        "veterinaria", "observaciones")
    pets = wide.select(F.col("n").alias("id"), "eliminado", "nombre", "especie", "raza",
                       "fecha_nacimiento", "duenio", F.col("n").alias("microchip_id"))
    return chips, pets


def write_registry(spark: SparkSession, out: str, wide: DataFrame, as_of: dt.date) -> DataFrame:
    """Validates and writes ``microchip`` and ``mascota`` under ``out`` (as
    ``<table>.parquet`` folders); returns the wide rows as staged."""
    staged = write_table(wide, f"{out}/_staging")
    chips, pets = split_registry(staged)
    if not audit_tables(chips, pets, as_of).isEmpty():
        raise InvalidRows("generated rows break registry rules; nothing published")
    write_table(chips, f"{out}/microchip.parquet")
    write_table(pets, f"{out}/mascota.parquet")
    return staged


def bulk_load_registry(spark: SparkSession, base_dir: str, rows: int = 200000,
                       tag: str = "CAAT1", as_of: dt.date | str | None = None) -> DataFrame:
    """Generates ``rows`` linked chips and pets from the catalogs in
    ``base_dir``, checks them against the registry rules, writes both tables
    and returns the generated rows."""
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    out = job_dir(spark, "bulk_load_registry", base_dir, rows, tag, as_of)
    return write_registry(spark, out, generate_registry(t, rows, tag, as_of), as_of)


def batch_chips(chips: DataFrame, tag: str) -> DataFrame:
    """Chips whose code starts with ``CHIP-<tag>-`` ignoring case and accents."""
    return chips.where(fold("codigo").startswith(fold_literal(f"CHIP-{tag}-")))


def chip_batch_numbering(spark: SparkSession, base_dir: str, tag: str = "ARC01") -> DataFrame:
    """The chips of one code batch numbered ``rn`` = 1..N by id, without
    gaps; the numbering does not depend on partitioning."""
    chips = batch_chips(Tables(spark, base_dir).microchip, tag).select("id", "codigo")
    return dense_number(chips, "id", "rn")


def _batch_sql(tag: str) -> str:
    return f"""
  SELECT id, codigo, row_number() OVER (ORDER BY id) AS rn FROM microchip
  WHERE starts_with(lower(strip_accents(rtrim(codigo, ' '))), '{fold_literal(f"CHIP-{tag}-")}')
"""


CHIP_BATCH_NUMBERING_SQL = _batch_sql("ARC01")


def stand_in_pets(t: Tables, tag: str, as_of: dt.date) -> DataFrame:
    """One pet per chip of the batch by the load's formulas on ``rn``."""
    sizes = catalog_sizes(t, PET_CATALOGS)
    numbered = dense_number(batch_chips(t.microchip, tag).select("id"), "id", "rn")
    pets = pet_columns(numbered.select(F.col("id").alias("microchip_id"), "rn"), F.col("rn"), t,
                       sizes, as_of)
    return pets.select("microchip_id", "rn", "nombre", "especie", "raza", "fecha_nacimiento",
                       "duenio", F.lit(0).cast("byte").alias("eliminado"))


def generate_pets_for_batch(spark: SparkSession, base_dir: str, tag: str = "ARC01",
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Creates one stand-in pet per chip of a code batch, linked to its chip.

    New pets get ids ``max(mascota.id) + rn``. They are checked with the
    intake rules (required values, lengths, birth date, chip exists, chip not
    already linked, no two new pets on one chip); pets passing every check
    are appended to ``mascota`` and the rest go to a quarantine table. Only
    key columns of the registry are read for the checks. Returns every
    generated pet.
    """
    from chipreg.plans.intake import PET_COLUMNS, registry_table_path, split_pet_batch

    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    out = job_dir(spark, "generate_pets_for_batch", base_dir, tag, as_of)
    pets = write_table(stand_in_pets(t, tag, as_of), f"{out}/pets")
    base = t.mascota.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    candidates = pets.select(F.col("rn").alias("fila"), (base + F.col("rn")).alias("id"),
                             *PET_COLUMNS)
    accepted, rejected = split_pet_batch(candidates, t.mascota, t.microchip, as_of)
    write_table(rejected.join(candidates, "fila"), f"{out}/quarantine")
    append_batch(accepted.select("id", *PET_COLUMNS), registry_table_path(
        spark, base_dir, "mascota", f"generate_pets_for_batch-{run_key(tag)}"), run_key(base_dir))
    return pets


def _stand_in_sql(tag: str) -> str:
    return f"""
WITH b AS ({_batch_sql(tag)}),
sz AS (SELECT (SELECT count(*) FROM cat_nombre_mascota) AS p, (SELECT count(*) FROM raza) AS r,
              (SELECT count(*) FROM cat_nombre) AS f),
br AS (SELECT r.id, e.nombre AS especie, r.nombre AS raza FROM raza r JOIN especie e
       ON r.especie_id = e.id)
SELECT b.id AS microchip_id, b.rn, pn.nombre, br.especie, br.raza,
       CAST(DATE '2026-12-31' + CAST(-3650 + b.rn % 3650 AS INTEGER) AS DATE) AS fecha_nacimiento,
       o.nombre || ' Apellido' || CASE WHEN length(CAST(b.rn AS VARCHAR)) >= 6
            THEN CAST(b.rn AS VARCHAR) ELSE lpad(CAST(b.rn AS VARCHAR), 6, '0') END AS duenio,
       CAST(0 AS TINYINT) AS eliminado
FROM b, sz
LEFT JOIN cat_nombre_mascota pn ON pn.id = 1 + (b.rn - 1) % sz.p
LEFT JOIN br ON br.id = 1 + (b.rn - 1) % sz.r
LEFT JOIN cat_nombre o ON o.id = 1 + b.rn % sz.f
"""


GENERATE_PETS_FOR_BATCH_SQL = _stand_in_sql("ARC01")


def registry_full_build(spark: SparkSession, base_dir: str, rows: int = 200000,
                        tag: str = "CAAT1", as_of: dt.date | str | None = None) -> DataFrame:
    """Runs the whole setup in order: generates the registry, runs the
    integrity checks (catalog links and registry rules), writes ``microchip``,
    ``mascota`` and the five catalogs, and only then publishes the report and masked views
    over the new tables. Returns ``tabla, filas`` per written table. A rerun
    with the same arguments replaces the tables rather than appending."""
    from chipreg.plans.views import register_views

    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    out = job_dir(spark, "registry_full_build", base_dir, rows, tag, as_of)
    species_ids = t.especie.select(F.col("id").alias("especie_id"))
    if not t.raza.join(species_ids, "especie_id", "left_anti").isEmpty():
        raise InvalidRows("breeds point at missing species; nothing published")
    write_registry(spark, out, generate_registry(t, rows, tag, as_of), as_of)
    for name in CATALOGS:
        write_table(read_table(spark, base_dir, name), f"{out}/{name}.parquet")
    register_views(spark, out, as_of=as_of)
    counts = [read_table(spark, out, name).agg(F.count(F.lit(1)).alias("filas"))
              .select(F.lit(name).alias("tabla"), "filas")
              for name in (*CATALOGS, "microchip", "mascota")]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result

