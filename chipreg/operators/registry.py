"""Relational building blocks shared by the registry's jobs.

* :func:`link_pets` - the one-to-one pet/chip equi-join every report starts from.
* :func:`catalog_key` - resolves a species or site argument (catalog id or text)
  to its comparison key without a round trip to the driver.
* :func:`attach_catalog_id` - maps free-typed text to a catalog id by folded
  equality; the catalogs are fixed-size lookups, so the planner broadcasts them
  on its own size check and falls back to a shuffle join otherwise.
* :func:`distinct_rows` - collapses delivered copies of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipreg.functions.text import fold, fold_literal

CHIP_DETAIL = ["codigo", "fecha_implantacion", "veterinaria", "observaciones"]
PET_DETAIL = ["nombre", "especie", "raza", "fecha_nacimiento", "duenio"]


def link_pets(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Linked registry rows: pets whose ``microchip_id`` equals a chip ``id``.

    Pets without a chip and chips without a pet drop out. Columns are renamed
    so nothing collides: ``chip_id``, ``chip_eliminado``, ``pet_id``,
    ``pet_eliminado``; the detail columns keep their names.
    """
    c = chips.select(
        F.col("id").alias("chip_id"),
        F.col("eliminado").alias("chip_eliminado"),
        *CHIP_DETAIL,
    )
    p = pets.select(
        F.col("id").alias("pet_id"),
        F.col("eliminado").alias("pet_eliminado"),
        *PET_DETAIL,
        "microchip_id",
    )
    return p.join(c, p["microchip_id"] == c["chip_id"], "inner")


def catalog_key(catalog: DataFrame, ref: int | str) -> Column:
    """Folded catalog name for ``ref``: a catalog id, or the name as text.

    An id becomes a scalar subquery over the (tiny) catalog, evaluated once by
    the optimizer; text is folded on the driver into a literal.
    """
    if isinstance(ref, str):
        return F.lit(fold_literal(ref))
    return catalog.where(F.col("id") == F.lit(ref)).select(fold("nombre")).scalar()


def attach_catalog_id(df: DataFrame, text_col: str, catalog: DataFrame, id_name: str) -> DataFrame:
    """Adds ``id_name``: the id of the catalog row whose name equals
    ``text_col`` ignoring case, accents and trailing spaces (null if none)."""
    lookup = catalog.select(fold("nombre").alias("_cat_key"), F.col("id").alias(id_name))
    keyed = df.withColumn("_txt_key", fold(text_col))
    return keyed.join(lookup, keyed["_txt_key"] == lookup["_cat_key"], "left").drop(
        "_txt_key", "_cat_key"
    )


def distinct_rows(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per ``key`` for inputs whose rows sharing a key are delivered
    copies of one another.

    Since the copies are whole-row copies, a full-row ``distinct`` keeps one
    of each: a hash aggregate on all columns with map-side combining.
    ``dropDuplicates(key)`` would carry the other columns in ``first()``
    buffers, which text columns push into a sort-based aggregate.
    """
    return df.distinct()
