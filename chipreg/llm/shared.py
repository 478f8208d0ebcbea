"""Steps that several text operators share: reliable checkpoints, connected
components, and a filter of fixed size for keys."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a key filter: 8 MB, whatever the number of keys.
FILTER_BITS = 26
_BLOCK_BITS = 15


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see: ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a new temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """The same rows read from a reliable checkpoint, so that a lost executor costs no earlier step."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Marks a table of a few narrow columns for broadcast if it has few rows; else the join shuffles."""
    return F.broadcast(df) if df.count() <= most_rows else df


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns. The result has ``node`` and ``component``,
    one row per node that has a link to another node.

    Each round hangs the neighbours of every node under the smallest of them,
    first the larger neighbours, then the smaller ones. The number of rounds
    grows with the logarithm of the longest chain. Neighbours are reduced to
    their minimum before a shuffle, so a node with very many links is no hot key.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        links = saved(
            larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def key_filter(keys: DataFrame) -> Broadcast:
    """A broadcast table of bits in which the bits of all given long keys are set.

    Its size is fixed, so it may go to every task. It never misses a key; other
    keys pass more often the more keys there are, so an exact step must follow.
    """
    def block(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _BLOCK_BITS, bool)
        bits[table.column("bit").to_numpy()] = True
        return pa.table({"block": table.column("block").slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - FILTER_BITS)
    blocks = (
        keys.select(F.shiftright(slot, _BLOCK_BITS).alias("block"), slot.bitwiseAND((1 << _BLOCK_BITS) - 1).alias("bit"))
        .distinct().groupBy("block").applyInArrow(block, "block long, bits binary").collect()
    )
    table = np.zeros((1 << FILTER_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS - 3), np.uint8)
    for row in blocks:
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.reshape(-1))


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned key can be one of those in a key filter's table."""
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8))) & 1 > 0


def sieve(batches: Iterator[pa.RecordBatch], table: Broadcast, wanted: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose last column, a long key, may be in a key filter, or with ``wanted`` false all others; without that column."""
    for batch in batches:
        may = may_hold(table.value, batch.column(batch.num_columns - 1).to_numpy().view(np.uint64))
        yield batch.select(list(range(batch.num_columns - 1))).filter(pa.array(may == wanted))


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit numbers as the signed ones with the same bits."""
    return pa.array(values.view(np.int64))
