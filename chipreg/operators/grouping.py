"""Grouped string lists that stay parallel when one group is huge.

``GROUP_CONCAT`` over a group that holds a large share of the table would be
assembled by a single task. :func:`rollup_with_lists` first concatenates inside
fixed id-range chunks of each group, which spreads a hot group over many
tasks, and then joins the (few) chunk strings per group in chunk order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def _joined(items: str, field: str, sep: str) -> Column:
    return F.array_join(F.transform(items, lambda x: x[field]), sep)


def rollup_with_lists(df: DataFrame, group_col: str, order_col: str, label_col: str,
                      label_name: str, count_name: str, columns: dict[str, str], sep: str,
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per ``group_col``: row count, smallest ``label_col``, and each ``columns``
    key joined by ``sep`` in ``order_col`` order (nulls skipped, duplicates kept),
    named by the mapping's values. ``order_col`` must be an integral, unique key.

    One scan and two aggregation stages: each id-range chunk of a group sorts
    its own rows, then a group's chunk strings are joined in order."""
    chunk_col = F.floor(F.col(order_col) / F.lit(chunk)).alias("_chunk")
    partial = df.groupBy(group_col, chunk_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(label_col).alias("_label"),
        F.array_sort(F.collect_list(F.struct(order_col, *columns))).alias("_items"))
    pieces = partial.select(group_col, "_chunk", "_n", "_label",
                            *[F.when(F.exists("_items", lambda x: x[src].isNotNull()),
                                     _joined("_items", src, sep)).alias(src) for src in columns])
    grouped = pieces.groupBy(group_col).agg(
        F.sum("_n").alias(count_name), F.min("_label").alias(label_name),
        F.array_sort(F.collect_list(F.struct("_chunk", *columns))).alias("_parts"))
    return grouped.select(group_col, count_name, label_name,
                          *[_joined("_parts", src, sep).alias(dst) for src, dst in columns.items()])


def count_with_label(df: DataFrame, group_cols: list[str], label_col: str, label_name: str,
                     count_name: str) -> DataFrame:
    """Rows per group plus the group's smallest ``label_col`` value.

    ``min`` over a string cannot run in a hash aggregate, so counting first
    per (group, label) keeps the big pass hash-based and partial; the sort
    based ``min`` then sees one row per distinct label only.
    """
    per_label = df.groupBy(*group_cols, F.col(label_col).alias("_label")).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_label.groupBy(*group_cols).agg(
        F.min("_label").alias(label_name), F.sum("_n").alias(count_name))
