"""Comparing two snapshots of a table, cheaply where they hardly differ.

Each snapshot is first reduced to one digest for every few hundred neighbouring
keys. In ranges whose digests differ, the rows' hashes are compared. Only rows
whose hashes differ are then joined and compared value by value, so the cost
follows the changes, not the table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.operators.keys import key_filter, split_by_keys
from chipreg.plans.maintenance import without_deleted_chips
from chipreg.plans.refresh import refresh_tables
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, write_table

#: Neighbouring keys that share a digest.
RANGE_KEYS = 256


class RepeatedKey(ValueError):
    """Raised when a snapshot holds a key twice, or a row without one."""


def check_key(snapshot: DataFrame, key: str) -> None:
    """Fails unless every row has a key of its own.

    Keys are marked in bitmaps, which tasks combine before they exchange them."""
    marks = snapshot.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count("*").alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("different"))
    if not marks.where("n != different").isEmpty():
        raise RepeatedKey(f"a snapshot has rows without a {key} of their own")


def differing_ranges(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The ranges of keys (``_range``) in which the snapshots differ.

    A digest adds up a hash of each row."""
    digest = F.sum(_row_hash(key, columns).cast("decimal(38,0)"))
    sides = [df.groupBy(_range(key).alias("_range")).agg(digest.alias(name)) for df, name in ((before, "_a"), (after, "_b"))]
    return sides[0].join(sides[1], "_range", "full").where("not (_a <=> _b)").select("_range")


def differing_keys(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The keys whose rows differ or that only one snapshot has, as ``id``."""
    near = key_filter(differing_ranges(before, after, key, columns))
    sides = [split_by_keys(df, _range(key), near)[0].select(F.col(key).alias("id"), _row_hash(key, columns).alias(name))
             for df, name in ((before, "_a"), (after, "_b"))]
    return sides[0].join(sides[1], "id", "full").where("not (_a <=> _b)").select("id")


def _row_hash(key: str, columns: list[str]) -> F.Column:
    """A hash of the whole row; nulls count as a value."""
    return F.xxhash64(key, *[F.struct(F.col(c).isNull(), F.col(c)) for c in columns])


def _range(key: str) -> F.Column:
    return F.floor(F.col(key) / RANGE_KEYS)


def compare_snapshots(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Lists what changed from one snapshot to the other.

    A key found in one of them only gives a row ``alta`` (new) or ``baja`` (gone). A
    key found in both gives a row ``cambio`` for each of ``columns`` whose value
    differs, with both values as text. Nulls equal each other; text is compared
    exactly. ``key`` is a column of whole numbers.
    """
    for snapshot in (before, after):
        check_key(snapshot, key)
    changed_keys = key_filter(differing_keys(before, after, key, columns))
    sides = [split_by_keys(df, key, changed_keys)[0].select(F.col(key).alias("id"), F.struct(*columns).alias(name))
             for df, name in ((before, "_a"), (after, "_b"))]
    text = lambda side, c: F.col(side)[c].cast("string")
    row = lambda kind, column, old, new: F.struct(
        F.lit(column).cast("string").alias("columna"), F.lit(kind).alias("cambio"), old.alias("antes"), new.alias("despues"))
    none = F.lit(None).cast("string")
    changed = F.filter(F.array(*[F.when(~F.col("_a")[c].eqNullSafe(F.col("_b")[c]), row("cambio", c, text("_a", c), text("_b", c))) for c in columns]),
                       lambda found: found.isNotNull())
    found = F.when(F.col("_a").isNull(), F.array(row("alta", None, none, none))).when(
        F.col("_b").isNull(), F.array(row("baja", None, none, none))).otherwise(changed)
    return sides[0].join(sides[1], "id", "full").select("id", F.inline(found))


def registry_snapshot_compare(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """What a refresh followed by a purge of deleted chips would change in chips and pets."""
    as_of, t = as_date(as_of), Tables(spark, base_dir)
    out = job_dir(spark, "registry_snapshot_compare", base_dir, as_of)
    pets, chips = without_deleted_chips(*refresh_tables(spark, base_dir, as_of, f"{out}/refresh"))
    found = []
    for name, before, after in (("microchip", t.microchip, chips), ("mascota", t.mascota, pets)):
        after = write_table(after, f"{out}/{name}")
        changes = compare_snapshots(before, after, "id", [c for c in before.columns if c != "id"])
        found.append(changes.select(F.lit(name).alias("tabla"), "id", "columna", "cambio", "antes", "despues"))
    return reduce(DataFrame.unionByName, found)
