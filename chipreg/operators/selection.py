"""Exact order statistics of groups of any size: the value at a rank, medians, and pages of a sorted table.

Nothing is sorted. Each round cuts the range in which a wanted value lies into a
few thousand parts, counts the rows of each and goes on with the one that
holds the rank. Tasks exchange counts only, so a group may hold any share of the
table. A few rounds are enough for any range of whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipreg.sources.warehouse import checkpoint_root

#: Parts into which a round cuts a range.
PARTS = 4096
#: Most searched values that are sent to every task; more are joined by a shuffle.
SMALL = 100_000


def values_at(rows: DataFrame, group: list[str], value: str, ranks: Column, weight: str | None = None) -> DataFrame:
    """The ``value`` at given ranks (from 1) of each group's rows in ascending order.

    ``value`` is a whole number; nulls don't count. ``ranks`` is an array computed
    from ``filas``, the group's number of rows; ranks outside it give no row.
    ``weight`` names a column that says how many equal rows a row stands for.
    Returns the group's columns, ``rank``, ``value`` and ``below``, the number of
    rows with a smaller value.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.where(F.col(value).isNotNull()).select(
        F.struct(F.lit(0).alias("_"), *group).alias("_group"), F.col(value).cast("long").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_n"))
    ends = rows.groupBy("_group").agg(F.sum("_n").alias("filas"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    wanted = (ends.withColumn("rank", F.explode(F.array_distinct(ranks))).where("rank between 1 and filas")
              .select("_group", F.col("rank").cast("long").alias("rank"), "_low", "_high", F.lit(0).cast("long").alias("below")).checkpoint())
    few = wanted.count() <= SMALL
    while not (still := wanted.where("_low < _high")).isEmpty():
        part = F.expr(f"(_value - _low) div ((_high - _low) div {PARTS} + 1)")
        counts = (rows.join(F.broadcast(still) if few else still, "_group").where("_value between _low and _high")
                  .groupBy("_group", "rank", "below", part.alias("_part"))
                  .agg(F.sum("_n").alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high")))
        before = F.sum("_n").over(Window.partitionBy("_group", "rank").orderBy("_part")) - F.col("_n") + F.col("below")
        found = (counts.withColumn("_before", before).where("_before < rank and rank <= _before + _n")
                 .select("_group", "rank", "_low", "_high", F.col("_before").alias("below")))
        wanted = wanted.where("_low = _high").unionByName(found).checkpoint()
    return wanted.select(*[F.col(f"_group.{c}").alias(c) for c in group], "rank", F.col("_low").alias("value"), "below")


def medians(rows: DataFrame, group: list[str], value: str, name: str, weight: str | None = None) -> DataFrame:
    """Each group's exact median as ``name``: the middle value, or the mean of the middle two."""
    middle = F.array(F.expr("(filas + 1) div 2"), F.expr("filas div 2 + 1"))
    return values_at(rows, group, value, middle, weight).groupBy(*group).agg(F.avg("value").alias(name))


def _row_at(df: DataFrame, order: list[str], rank: int) -> list[int]:
    """The ``order`` values of the row at ``rank``; each column narrows the rows for the next."""
    found = []
    for column in order:
        row = values_at(df, [], column, F.array(F.lit(rank))).first()
        found.append(row["value"])
        df, rank = df.where(F.col(column) == row["value"]), rank - row["below"]
    return found


def page(df: DataFrame, order: list[str], skip: int, size: int, position: str) -> DataFrame:
    """The ``size`` rows after the first ``skip``, numbered from ``skip`` + 1 in ``position``.

    ``order`` names columns of whole numbers without nulls that together tell all
    rows apart. Only the rows of the page are sorted.
    """
    last = min(skip + size, df.count())
    if skip < 0 or last <= skip:
        return df.where(F.lit(False)).withColumn(position, F.lit(0).cast("long"))
    key = F.struct(*order)
    first, final = (F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(order, _row_at(df, order, rank))]) for rank in (skip + 1, last))
    leading = F.col(order[0]).between(first.getField(order[0]), final.getField(order[0]))
    place = F.row_number().over(Window.orderBy(*order)) + F.lit(skip).cast("long")
    return df.where(leading & (key >= first) & (key <= final)).withColumn(position, place)
