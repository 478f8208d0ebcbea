"""Finding the rows of a large table that a smaller one names, before any shuffle.

The keys of the smaller table become a filter of fixed size that goes to every
task. It never misses a key. A few other rows pass too, so an exact join follows;
only the rows that pass are shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipreg.sources.warehouse import checkpoint_root

#: A filter has 2^27 bits at most, as words of 64; words without a key are left out.
FILTER_BITS = 27


def _place(key: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a key; null for a null key, which equals no other."""
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - FILTER_BITS)
    return F.when(key.isNotNull(), F.shiftright(slot, 6)), slot.bitwiseAND(63).cast("int")


def key_filter(keys: DataFrame) -> DataFrame:
    """The filter of all keys in the only column of ``keys``, for :func:`split_by_keys`."""
    word, bit = _place(F.col(keys.columns[0]))
    places = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    return places.where("_word is not null").groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))


def split_by_keys(df: DataFrame, key: Column | str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be in the filter ``wanted``, rows whose key surely is not).

    ``key`` has the type of the filter's keys. Rows with a null key are among the second."""
    word, bit = _place(F.col(key) if isinstance(key, str) else key)
    found = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return df.join(F.broadcast(wanted), found, "left_semi"), df.join(F.broadcast(wanted), found, "left_anti")


def join_changes(table: DataFrame, changes: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Left join of a large table with ``changes``, whose keys are all in the filter ``wanted``."""
    may, others = split_by_keys(table, key, wanted)
    return may.join(changes, key, "left").unionByName(others, allowMissingColumns=True)


def named_keys(keys: DataFrame, names: DataFrame) -> DataFrame:
    """Those of a large table's ``keys`` that ``names`` holds too, each once. Both have one column, of the same name."""
    checkpoint_root(keys.sparkSession)
    may, _ = split_by_keys(keys, keys.columns[0], key_filter(names))
    return may.distinct().join(names, keys.columns[0], "left_semi").checkpoint()


def mark_missing(rows: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Adds ``_missing``: whether a row's ``key`` is null or not in the only column of a large table's ``names``.

    Only bare keys are compared; of the rows themselves, those of missing keys are shuffled."""
    checkpoint_root(rows.sparkSession)
    keys = rows.select(key)
    named, _ = split_by_keys(names.toDF(key), key, key_filter(keys))
    missing = keys.where(F.col(key).isNotNull()).distinct().join(named, key, "left_anti").checkpoint()
    marked = join_changes(rows, missing.withColumn("_missing", F.lit(True)), key, key_filter(missing))
    return marked.withColumn("_missing", F.col(key).isNull() | F.col("_missing").isNotNull())


def split_off(rows: DataFrame, found: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(``found`` with the columns of the rows that have its keys, all other rows), for few ``found`` among many rows."""
    checkpoint_root(rows.sparkSession)
    found = found.checkpoint()
    may, others = split_by_keys(rows, key, key_filter(found.select(key)))
    return found.join(may, key), others.unionByName(may.join(found, key, "left_anti"))
