"""Mixes documents of several sources so that each source gives its target share of words.

A document may belong to more than one source. Documents are first summed by
their set of sources. A minimum-cost flow then routes the words of each set to
the sources' targets: the first pass over a document is free and each further
pass costs more, so nothing is repeated while unused text is left. Last, each
set's share becomes whole documents, picked in a seeded random order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipreg.llm.shared import saved

#: Sets of sources that the flow may join; it runs on the driver.
MAX_SETS = 50_000
#: Parts into which the seeded order of a set's documents is cut; only one part is sorted.
ORDER_PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``source_size``.

    The sources, ordered by code point with null last, take the weights in turn
    and share ``share`` times all words by weight. No target exceeds ``most``
    times its source's size; the excess goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = saved(
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
    )
    total = limits.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # the level only rises, and each pass fills one source more at least
        at_limit = F.col("limit") <= F.col("weight") * level
        filled, used, left = limits.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight")))
        ).first()
        if filled == full or not left:
            break
        level, full = max(0.0, total * share - (used or 0)) / left, filled
    return limits.select("source", "source_size", F.least("limit", F.col("weight") * level if left else F.col("limit")).alias("target"))


def least_repeated_flow(sets: list[tuple[tuple, int]], targets: dict, passes: int) -> list[int]:
    """Words to take from each set of sources, given (sources, words) and each source's target.

    The cost of a word is the number of earlier passes over its document. Costs
    rise, so the flow fills the first pass as far as the targets allow, then
    the second, and so on; each augmenting path may move words that an earlier
    one routed to another source, but takes none back from a set.
    """
    room = dict(targets)
    routed: list[dict] = [dict.fromkeys(sources, 0) for sources, _ in sets]
    members: dict = {}
    for i, (sources, _) in enumerate(sets):
        for s in sources:
            members.setdefault(s, []).append(i)
    for _ in range(passes):
        for i, (_, words) in enumerate(sets):
            while words and (path := _path_to_room(i, routed, members, room)):
                # The path gives words of one set to a source, which passes as many of another set on.
                moved = min(words, room[path[-1][1]], *(routed[j][s] for (_, s), (j, _) in zip(path, path[1:])))
                for (j, s), (k, _) in zip(path, path[1:]):
                    routed[j][s] += moved
                    routed[k][s] -= moved
                routed[path[-1][0]][path[-1][1]] += moved
                room[path[-1][1]] -= moved
                words -= moved
    return [sum(r.values()) for r in routed]


def _path_to_room(start: int, routed: list[dict], members: dict, room: dict) -> list[tuple] | None:
    """The shortest chain of (set, source) from a set to a source with room left."""
    came, queue = {start: None}, deque([start])
    seen: set = set()
    while queue:
        i = queue.popleft()
        for s in routed[i]:
            if s in seen:
                continue
            seen.add(s)
            if room[s] > 0:
                path = [(i, s)]
                while came[path[0][0]]:
                    path.insert(0, came[path[0][0]])
                return path
            for j in members[s]:
                if j not in came and routed[j][s] > 0:
                    came[j] = (i, s)
                    queue.append(j)
    return None


def mix(docs: DataFrame, targets: DataFrame, key: str = "doc_id", passes: int = 2, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has a key, ``sources`` (an array without repeats; a null entry is a
    source like any other) and ``size``. ``targets`` has ``source`` and ``target``.
    Adds ``copies``, the number of times the document is in the mix, and
    ``taken``, its words times its copies. Other columns stay. A document
    without sources or words is not taken. Rows with equal keys are taken
    together. Two more documents of each set are added or taken out if that brings
    the set closer to its share.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.withColumn("_set", F.array_sort("sources", lambda a, b: F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), 1).when(b.isNull(), -1).when(a < b, -1).when(a > b, 1).otherwise(0)))
    sums = docs.groupBy("_set").agg(F.sum("size").alias("words")).where("words > 0 and size(_set) > 0")
    rows = sums.limit(MAX_SETS + 1).collect()
    if len(rows) > MAX_SETS:
        raise ValueError(f"the documents have more than {MAX_SETS} different sets of sources; merge rare sources first")
    goal = {r.source: round(r.target) for r in targets.limit(MAX_SETS).collect()}
    sets = sorted(((tuple(s for s in r._set if s in goal), r.words, r._set) for r in rows), key=lambda x: [(s is None, s or "") for s in x[2]])
    taken = least_repeated_flow([x[:2] for x in sets], goal, passes)
    shares = spark.createDataFrame(
        [(names, t // words, t % words) for (_, words, names), t in zip(sets, taken)],
        "_set array<string>, _full long, _rest long",
    )
    order = F.xxhash64(F.lit(seed), key)
    docs = docs.join(F.broadcast(shares), "_set", "left").withColumn("_order", order).withColumn("_part", F.shiftrightunsigned(order, 52))
    part = Window.partitionBy("_set").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        docs.groupBy("_set", "_part").agg(F.sum("size").alias("_words"), F.first("_rest").alias("_rest"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(part), F.lit(0)))
    )
    #: The one part of each set in which the share is used up; all parts before it are taken whole.
    last = parts.where("_before < _rest and _before + _words >= _rest").select("_set", F.col("_part").alias("_last"), "_before")
    docs = docs.join(F.broadcast(last), "_set", "left")
    inside = Window.partitionBy("_set").orderBy("_order", key)
    edge = (
        docs.where("_part = _last").withColumn("_upto", F.col("_before") + F.sum("size").over(inside))
        .withColumn("_extra", (F.col("_upto") - F.col("size") / 2 <= F.col("_rest")).cast("long")).drop("_upto")
    )
    rest = docs.where("(_part = _last) is not true").withColumn("_extra", F.coalesce((F.col("_part") < F.col("_last")).cast("long"), F.lit(0)))
    docs = saved(rest.unionByName(edge).drop("_part", "_last", "_before"))
    for _ in range(2):
        gaps = docs.groupBy("_set").agg((F.first("_rest") - F.sum(F.col("size") * F.col("_extra"))).alias("_gap"))
        change = F.col("size") * (1 - 2 * F.col("_extra"))
        off = F.abs(F.col("_gap") - change)
        best = (
            docs.join(F.broadcast(gaps), "_set").where(off < F.abs("_gap"))
            .groupBy("_set").agg(F.min(F.struct(off, "_order", F.col(key).alias("_key"))).alias("_best")).select("_set", "_best._key")
        )
        swap = F.coalesce(F.col(key) == F.col("_key"), F.lit(False))
        docs = docs.join(F.broadcast(best), "_set", "left").withColumn("_extra", F.when(swap, 1 - F.col("_extra")).otherwise(F.col("_extra"))).drop("_key")
    copies = F.when(F.col("size") > 0, F.coalesce("_full", F.lit(0)) + F.col("_extra")).otherwise(0)
    return docs.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).drop("_set", "_full", "_rest", "_order", "_extra")


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per document with the words that a mix by source takes from it.

    Columns: ``doc_id, size, source_size, target, taken, copies``. A null text has
    size 0; a null source is a source of its own.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, most))
    mixed = mix(sized.withColumn("sources", F.array("source")), targets, passes=int(most))
    known = targets.withColumnRenamed("source", "_source")
    return (
        mixed.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
    )
