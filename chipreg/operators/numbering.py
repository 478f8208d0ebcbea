"""Dense 1..N numbering of a whole table without a single-task window.

``row_number() OVER (ORDER BY k)`` with no partition runs in one task. This
numbers rows in parallel instead:

1. range-partition the rows on the order key and sort within partitions
   (Spark samples balanced bounds, so a hot key range does not land in one
   task unless a single key value is hot, and order keys here are unique);
2. checkpoint, so every later pass sees the same partitions and order;
3. count rows per partition (one small row per partition), turn the counts
   into running offsets, and add each row's offset to its position inside its
   partition.

The result is the same for any partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chipreg.sources.warehouse import checkpoint_root


def dense_number(df: DataFrame, order_col: str | list[str], out_col: str = "rn", start: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Adds ``out_col`` = start, start+1, ... in ``order_col`` order (a unique
    key: one column or a list of columns). Spark sizes the shuffle unless
    ``partitions`` is given."""
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    checkpoint_root(df.sparkSession)
    ranges = [partitions] if partitions else []
    ordered = df.repartitionByRange(*ranges, *order_cols).sortWithinPartitions(*order_cols)
    frozen = ordered.checkpoint(eager=True)

    positioned = frozen.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        out_col, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long")
    ).drop("_part", "_pos", "_off")


def running_sum(df: DataFrame, position: str, value_col: str, out_col: str,
                block: int = 100_000) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over all rows up to and
    including this one in the order of ``position``, a dense number.

    Sums run within blocks of ``block`` positions, shifted by the totals of the
    blocks before. Only the totals, one row per block, meet in one task."""
    blocked = df.withColumn("_block", F.expr(f"{position} div {block}"))
    local = blocked.withColumn("_local", F.sum(value_col).over(
        Window.partitionBy("_block").orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = blocked.groupBy("_block").agg(F.sum(value_col).alias("_tot"))
    offsets = totals.select("_block", F.coalesce(
        F.sum("_tot").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return local.join(offsets, "_block").withColumn(
        out_col, F.col("_local") + F.col("_off")).drop("_block", "_local", "_off")
