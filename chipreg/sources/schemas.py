"""Declared schemas of every registry table.

Tables are always read with these schemas (never inferred), so a file with a
drifting type fails at scan time instead of producing silently wrong values.
Column names keep the registry's Spanish vocabulary: ``mascota`` pet,
``duenio`` owner, ``especie`` species, ``raza`` breed, ``veterinaria`` clinic
site, ``codigo`` chip code, ``eliminado`` soft-delete flag.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ESPECIE = _schema(("id", T.LongType()), ("nombre", T.StringType()))
RAZA = _schema(("id", T.LongType()), ("especie_id", T.LongType()), ("nombre", T.StringType()))
VETERINARIA_CAT = _schema(("id", T.ByteType()), ("nombre", T.StringType()))
CAT_NOMBRE_MASCOTA = _schema(("id", T.ShortType()), ("nombre", T.StringType()))
CAT_NOMBRE = _schema(("id", T.ShortType()), ("nombre", T.StringType()))

MICROCHIP = _schema(
    ("id", T.LongType()),
    ("eliminado", T.ByteType()),
    ("codigo", T.StringType()),
    ("fecha_implantacion", T.DateType()),
    ("veterinaria", T.StringType()),
    ("observaciones", T.StringType()),
)

MASCOTA = _schema(
    ("id", T.LongType()),
    ("eliminado", T.ByteType()),
    ("nombre", T.StringType()),
    ("especie", T.StringType()),
    ("raza", T.StringType()),
    ("fecha_nacimiento", T.DateType()),
    ("duenio", T.StringType()),
    ("microchip_id", T.LongType()),
)

CHIP_INTAKE = _schema(
    ("fila", T.LongType()),
    ("eliminado", T.ByteType()),
    ("codigo", T.StringType()),
    ("fecha_implantacion", T.DateType()),
    ("veterinaria", T.StringType()),
    ("observaciones", T.StringType()),
    ("recibido_en", T.TimestampType()),
)

PET_INTAKE = _schema(
    ("fila", T.LongType()),
    ("eliminado", T.ByteType()),
    ("nombre", T.StringType()),
    ("especie", T.StringType()),
    ("raza", T.StringType()),
    ("fecha_nacimiento", T.DateType()),
    ("duenio", T.StringType()),
    ("microchip_id", T.LongType()),
    ("recibido_en", T.TimestampType()),
)

CHIP_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("microchip_id", T.LongType()),
    ("columna", T.StringType()),
    ("valor", T.StringType()),
    ("cambiado_en", T.TimestampType()),
)

CHIP_ATTEMPTS = _schema(
    ("id", T.LongType()),
    ("etiqueta", T.StringType()),
    ("microchip_id", T.LongType()),
    ("intento", T.IntegerType()),
    ("error_code", T.IntegerType()),
    ("inicio", T.TimestampType()),
)

TIMING_RUNS = _schema(
    ("id", T.LongType()),
    ("pasada_id", T.LongType()),
    ("query_code", T.StringType()),
    ("variant", T.StringType()),
    ("run", T.ByteType()),
    ("micros", T.LongType()),
    ("medido_en", T.TimestampType()),
)

PET_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("mascota_id", T.LongType()),
    ("eliminado", T.ByteType()),
    ("nombre", T.StringType()),
    ("especie", T.StringType()),
    ("raza", T.StringType()),
    ("fecha_nacimiento", T.DateType()),
    ("duenio", T.StringType()),
    ("cambiado_en", T.TimestampType()),
)

VISITAS = _schema(
    ("id", T.LongType()),
    ("duenio", T.StringType()),
    ("veterinaria", T.StringType()),
    ("fecha", T.DateType()),
)

TABLES: dict[str, T.StructType] = {
    "especie": ESPECIE,
    "raza": RAZA,
    "veterinaria_cat": VETERINARIA_CAT,
    "cat_nombre_mascota": CAT_NOMBRE_MASCOTA,
    "cat_nombre": CAT_NOMBRE,
    "microchip": MICROCHIP,
    "mascota": MASCOTA,
    "chip_intake": CHIP_INTAKE,
    "pet_intake": PET_INTAKE,
    "chip_changes": CHIP_CHANGES,
    "chip_attempts": CHIP_ATTEMPTS,
    "timing_runs": TIMING_RUNS,
    "pet_changes": PET_CHANGES,
    "visitas": VISITAS,
}

# Column length limits, in characters, of the registry's text columns.
CHIP_TEXT_LIMITS = {"codigo": 25, "veterinaria": 120, "observaciones": 255}
PET_TEXT_LIMITS = {"nombre": 60, "especie": 30, "raza": 60, "duenio": 120}

# Columns that may not be null.
CHIP_REQUIRED = ("eliminado", "codigo")
PET_REQUIRED = ("eliminado", "nombre", "especie", "duenio")

# Error codes reported by the checks, as the source database numbered them.
ERR_NOT_NULL = 1048
ERR_DUPLICATE = 1062
ERR_TOO_LONG = 1406
ERR_NO_PARENT = 1452
ERR_FUTURE_DATE = 1644
ERR_CHECK = 3819
ERR_DEADLOCK = 1213
ERR_LOCK_WAIT = 1205
