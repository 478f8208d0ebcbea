"""Published registry views: recent implant detail, daily first implants and
the owner roll-up.

:func:`register_views` publishes them (and the masked views) as temporary
views of a session, the way the registry exposes them to report readers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date, days_back, months_back
from chipreg.functions.text import fold
from chipreg.operators.grouping import rollup_with_lists
from chipreg.operators.registry import link_pets
from chipreg.sources.tables import Tables


def _detail(linked: DataFrame, as_of: dt.date) -> DataFrame:
    return linked.select(
        "codigo", "fecha_implantacion", "veterinaria", "observaciones",
        F.col("nombre").alias("mascota_nombre"), "especie", "raza", "fecha_nacimiento",
        "duenio",
        F.datediff(F.lit(as_of), F.col("fecha_implantacion")).alias("dias_desde_implantacion"),
    )


def recent_and_reserved(spark: SparkSession, base_dir: str, days: int = 10,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Detail of linked pets whose chip is dated on or after ``as_of - days``
    (no upper bound, so chips reserved at a future date are included),
    newest first."""
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    linked = link_pets(t.mascota, t.microchip).where(
        F.col("fecha_implantacion") >= F.lit(days_back(as_of, days))
    )
    return _detail(linked, as_of).orderBy(F.desc("fecha_implantacion"), "codigo")


_DETAIL_SQL = """c.codigo, c.fecha_implantacion, c.veterinaria, c.observaciones,
       m.nombre AS mascota_nombre, m.especie, m.raza, m.fecha_nacimiento, m.duenio,
       CAST(date_diff('day', c.fecha_implantacion, DATE '2026-12-31') AS INTEGER)
           AS dias_desde_implantacion"""

RECENT_AND_RESERVED_SQL = f"""
SELECT {_DETAIL_SQL}
FROM mascota m JOIN microchip c ON m.microchip_id = c.id
WHERE c.fecha_implantacion >= DATE '2026-12-21'
"""


def recent_months_detail(spark: SparkSession, base_dir: str, months: int = 6,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """As :func:`recent_and_reserved` over the trailing calendar months."""
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    linked = link_pets(t.mascota, t.microchip).where(
        F.col("fecha_implantacion") >= months_back(as_of, months)
    )
    return _detail(linked, as_of).orderBy(F.desc("fecha_implantacion"), "codigo")


RECENT_MONTHS_DETAIL_SQL = f"""
SELECT {_DETAIL_SQL}
FROM mascota m JOIN microchip c ON m.microchip_id = c.id
WHERE c.fecha_implantacion >= CAST(DATE '2026-12-31' - INTERVAL 6 MONTH AS DATE)
"""


def daily_first_implants(spark: SparkSession, base_dir: str, days: int = 10, n: int = 5,
                         min_age: int = 60, as_of: dt.date | str | None = None) -> DataFrame:
    """Per implant date in ``[as_of - days, as_of]``, the ``n`` lowest chip
    ids among linked pets at least ``min_age`` days old (the registry's third
    benchmark query). Filters apply before numbering.

    The per-date ranking is a top-n window: Spark inserts a partial group
    limit before the shuffle, so a date holding a pile of chips sends at most
    ``n`` rows per map task to the window.
    """
    as_of = as_date(as_of)
    t = Tables(spark, base_dir)
    linked = link_pets(t.mascota, t.microchip).where(
        F.col("fecha_implantacion").between(F.lit(days_back(as_of, days)), F.lit(as_of))
        & (F.col("fecha_nacimiento") <= F.lit(days_back(as_of, min_age)))
    )
    by_day = Window.partitionBy("fecha_implantacion").orderBy("chip_id")
    ranked = linked.withColumn("rn_por_dia", F.row_number().over(by_day)).where(
        F.col("rn_por_dia") <= n
    )
    return ranked.select(
        F.col("chip_id").alias("id"),
        "codigo", "fecha_implantacion", "veterinaria", "observaciones",
        F.col("nombre").alias("mascota_nombre"), "especie", "raza", "fecha_nacimiento", "duenio",
        F.datediff(F.lit(as_of), F.col("fecha_implantacion")).alias("dias_desde_implantacion"),
        F.col("rn_por_dia").cast("int").alias("rn_por_dia"),
    ).orderBy(F.desc("fecha_implantacion"), "id")


DAILY_FIRST_IMPLANTS_SQL = f"""
SELECT * FROM (
  SELECT c.id, {_DETAIL_SQL},
         CAST(row_number() OVER (PARTITION BY c.fecha_implantacion ORDER BY c.id) AS INTEGER)
             AS rn_por_dia
  FROM mascota m JOIN microchip c ON m.microchip_id = c.id
  WHERE c.fecha_implantacion BETWEEN DATE '2026-12-21' AND DATE '2026-12-31'
    AND m.fecha_nacimiento <= DATE '2026-11-01'
) WHERE rn_por_dia <= 5
"""


def owner_rollup(spark: SparkSession, base_dir: str, more_than: int = 1) -> DataFrame:
    """Owners with more than ``more_than`` pets: count, and the pets' names
    and species joined by ``', '`` in pet-id order (no length cap).

    Owners are spellings equal ignoring case, accents and trailing spaces.
    The lists are built in id-range chunks in parallel and then joined, so a
    shelter owning a large share of all pets is not assembled by one task.
    """
    pets = Tables(spark, base_dir).mascota.select(
        fold("duenio").alias("_owner"), "duenio", "id", "nombre", "especie"
    )
    owners = rollup_with_lists(pets, "_owner", "id", "duenio", "duenio", "total_mascotas",
                               {"nombre": "nombres_mascotas", "especie": "especies"}, ", ")
    return (
        owners.where(F.col("total_mascotas") > more_than)
        .select("duenio", "total_mascotas", "nombres_mascotas", "especies")
        .orderBy(F.desc("total_mascotas"), "duenio")
    )


OWNER_ROLLUP_SQL = """
SELECT min(duenio) AS duenio, count(*) AS total_mascotas,
       string_agg(nombre, ', ' ORDER BY id) AS nombres_mascotas,
       string_agg(especie, ', ' ORDER BY id) AS especies
FROM mascota
GROUP BY lower(strip_accents(rtrim(duenio, ' ')))
HAVING count(*) > 1
"""


CATALOGS = ("especie", "raza", "veterinaria_cat", "cat_nombre_mascota", "cat_nombre")


def register_views(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                   prefix: str = "") -> list[str]:
    """Publishes the registry tables and views as session temporary views and
    returns their names. Reading a view re-runs its plan over the tables."""
    from chipreg.plans import generate, privacy

    t = Tables(spark, base_dir)
    views = {
        **{name: getattr(t, name) for name in CATALOGS},
        "v_raza_con_especie": generate.breed_with_species(spark, base_dir),
        "microchip": t.microchip,
        "mascota": t.mascota,
        "v_mascotas_con_chips_10d_y_reservas": recent_and_reserved(spark, base_dir, as_of=as_of),
        "v_mascotas_chips_10d_5reg": daily_first_implants(spark, base_dir, as_of=as_of),
        "v_mascotas_y_chips_ultimos_seis_meses": recent_months_detail(spark, base_dir, as_of=as_of),
        "v_duenios_varias_mascotas": owner_rollup(spark, base_dir),
        "v_mascota_segura": privacy.pets_without_owner(spark, base_dir),
        "v_microchip_segura": privacy.masked_chips(spark, base_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


def publish_views(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Publishes the catalogs and the report, lookup and masked views under
    their names, and returns how many rows each has (``vista, filas``)."""
    names = [n for n in register_views(spark, base_dir, as_of) if n in CATALOGS or n.startswith("v_")]
    counts = [spark.table(n).agg(F.count("*").alias("filas")).select(F.lit(n).alias("vista"), "filas") for n in names]
    return reduce(DataFrame.unionByName, counts)
