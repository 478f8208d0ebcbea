"""Removes lines that nearly equal an earlier line of the corpus.

Each line gets a MinHash signature of its character shingles. Lines that agree
in one band of it are candidates, however many share the band; the Jaccard
similarity of their shingles decides. Links join lines to components, and of each component the first line
of the document with the smallest id stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chipreg.llm.shared import as_long, connected_components, key_filter, may_hold, saved, sieve, small_side
from chipreg.llm.words import STEP_BYTES, mixed, prefix_hashes, span_hashes, steps, text_bytes

#: Characters of a shingle, and the least similarity of linked lines.
SHINGLE, SIMILAR = 5, 0.8
#: At a similarity of 0.8, 14 bands of 4 numbers miss 6 of 10,000 pairs. With fewer numbers,
#: the lines that share a band by chance soon outnumber all others as a corpus grows.
BANDS, ROWS = 14, 4  # their product is at most the number of slots of a signature
_SLOT_BITS = 6
_SLOTS = 1 << _SLOT_BITS
#: Long columns that hold a line's band keys, 32 bits of each. Its sketch is one more: a bit of each slot.
KEYS = [f"k{i}" for i in range(BANDS // 2)]
#: Slots in which the sketches of similar lines agree at least; on average it is 58 of 64 at a similarity of 0.8.
AGREEING = 47
#: Lines of a block. A band with more lines is cut into blocks, and each two of them are compared.
GROUP = 1024
#: How far each slot of a signature steps in search of a full one; odd, so that it comes past all.
_STRIDES = np.random.default_rng(5).integers(0, _SLOTS // 2, _SLOTS) * 2 + 1


class Lines(NamedTuple):
    """Lines of many texts: row, place in the row from 0, hash, and whether there is anything but white space."""

    row: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    full: np.ndarray
    sums: np.ndarray
    data: np.ndarray


def split_lines(column: pa.Array) -> Lines:
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    there = np.asarray(column.is_valid())
    start = np.concatenate([offsets[:-1][there], breaks + 1])
    row = np.concatenate([np.flatnonzero(there), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    last = np.concatenate([row[1:] != row[:-1], np.ones(min(1, len(row)), bool)])
    end = np.where(last, offsets[row + 1], np.concatenate([start[1:], start[:1]]) - 1)
    first = np.searchsorted(row, row)
    sums = prefix_hashes(data)
    ink = np.concatenate([[0], np.cumsum((data > 32) | (data < 9))])
    return Lines(row, np.arange(len(row)) - first, start, end, span_hashes(sums, start, end), ink[end] > ink[start], sums, data)


def shingles(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of the chosen lines, end to end, and where each line's begin.

    A line with fewer characters than a shingle is one shingle.
    """
    begins = np.concatenate([np.flatnonzero((lines.data & 0xC0) != 0x80), [len(lines.data)]])
    low, high = np.searchsorted(begins, lines.start[chosen]), np.searchsorted(begins, lines.end[chosen])
    count = np.maximum(1, high - low - SHINGLE + 1)
    first = np.concatenate([[0], np.cumsum(count)])
    everywhere = span_hashes(lines.sums, begins[:-SHINGLE], begins[SHINGLE:])
    short = high - low < SHINGLE
    at = np.arange(first[-1]) + np.repeat(np.where(short, 0, low) - first[:-1], count)
    hashes = everywhere[at] if len(everywhere) else np.zeros(first[-1], np.uint64)
    hashes[first[:-1][short]] = span_hashes(lines.sums, lines.start[chosen][short], lines.end[chosen][short])
    return hashes, first[:-1]


def band_keys(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of band keys for each line, and its signature.

    The signature has one permutation: a shingle's hash picks a slot, and the slot
    keeps its smallest. An empty slot copies a full one, the same for equal sets.
    """
    slots = np.repeat(np.arange(len(first)) * _SLOTS, np.diff(first, append=len(hashes)))
    slots += (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
    least = np.full(len(first) * _SLOTS, 2**32, np.uint64)
    np.minimum.at(least, slots, hashes & np.uint64(2**32 - 1))
    filled = least.copy()
    empty, step = np.flatnonzero(least == 2**32), 0
    while len(empty):
        step += 1
        slot = empty % _SLOTS
        filled[empty] = least[empty - slot + (slot + step * _STRIDES[slot]) % _SLOTS] + np.uint64(step << 33)
        empty = empty[filled[empty] & np.uint64(2**32) > 0]
    keys = np.zeros((len(first), BANDS), np.uint64)
    for i, numbers in enumerate(filled.reshape(-1, _SLOTS).T[:BANDS * ROWS]):
        keys[:, i // ROWS] = keys[:, i // ROWS] * np.uint64(0xD6E8FEB86659FD93) + numbers + np.uint64(i // ROWS + 1)
    return mixed(keys), filled.reshape(-1, _SLOTS)


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit of each slot of each line's signature."""
    return np.packbits(mixed(signature) >> np.uint64(63) > 0, axis=1).view(np.uint64)[:, 0]


def agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two lines' sketches have enough slots in common for the lines to be similar."""
    return np.bitwise_count(a ^ b) <= _SLOTS - AGREEING


def packed(keys: np.ndarray, signature: np.ndarray) -> dict[str, pa.Array]:
    """Half of each band key, and sketches, as long columns, which Spark can group by hash."""
    longs = (keys >> np.uint64(32)).astype(np.uint32).view(np.int64)
    return {name: pa.array(np.ascontiguousarray(longs[:, i])) for i, name in enumerate(KEYS)} | {"sketch": as_long(sketches(signature))}


def unpacked(batch: pa.RecordBatch) -> np.ndarray:
    """The bands of all lines end to end: numbers of 40 bits, at the upper end of 64."""
    halves = np.stack([batch.column(name).to_numpy() for name in KEYS], axis=1).view(np.uint32).astype(np.uint64)
    return (mixed(halves + (np.arange(BANDS, dtype=np.uint64) << np.uint64(32))) >> np.uint64(24) << np.uint64(24)).reshape(-1)


def possible_groups(sketch: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first line that each line may be connected to.

    ``ends`` has the end of each line's group. Lines whose sketches agree in too few
    slots are not similar and need no exact comparison.
    """
    root, here, step = np.arange(len(ends)), np.arange(len(ends)), 0
    while len(here):
        step += 1
        here = here[here + step < ends[here]]
        close = here[agree(sketch[here], sketch[here + step])]
        a, b = root[close], root[close + step]
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
    return root


def linked_lines(texts: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar lines that connect all similar ones of each group; ``ends`` has the ends of the groups.

    In each round, one line of every group is compared with all lines of the group
    that nothing is linked to yet; next come the lines that were linked to it.
    """
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    lines = Lines(none, none, offsets[:-1], offsets[1:], none, none, prefix_hashes(data), data)
    hashes, first = shingles(lines, np.arange(len(texts)))
    sketch = sketches(band_keys(hashes, first)[1])
    # The line's number takes the place of the last bits, so that one sort puts each line's different shingles together.
    bits = np.uint64(64 - len(texts).bit_length())
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first, append=len(hashes)))
    hashes = np.sort(owner << bits | hashes >> np.uint64(64) - bits)
    hashes = hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]
    owner, hashes = (hashes >> bits).view(np.int64), hashes & (np.uint64(1) << bits) - np.uint64(1)
    size = np.bincount(owner, minlength=len(texts))
    start = np.cumsum(size) - size

    begins = np.concatenate([[0], ends[:-1]])
    group = np.repeat(np.arange(len(ends)), ends - begins)
    waiting, left = np.zeros(len(texts), bool), np.ones(len(texts), bool)
    found = []
    live = np.arange(len(texts))
    while len(live):
        # The next line of each group: one that is linked already, if there is any.
        rank = live + np.where(waiting[live], 0, len(texts))
        edge = np.flatnonzero(np.diff(group[live], prepend=-1))
        head = np.minimum.reduceat(rank, edge) % len(texts)
        waiting[head] = left[head] = False
        others = live[left[live]]
        heads = np.zeros(len(ends), np.int64)
        heads[group[head]] = head
        mine = heads[group[others]]
        # Short lines have too few shingles for a sketch, and are quick to compare.
        possible = agree(sketch[others], sketch[mine]) | (size[others] < _SLOTS)
        others, mine = others[possible], mine[possible]
        head = np.unique(mine)
        if len(others):
            span = lambda rows: np.arange(size[rows].sum()) + np.repeat(start[rows] - np.cumsum(size[rows]) + size[rows], size[rows])
            marked = lambda rows: np.repeat(group[rows].astype(np.uint64) << bits, size[rows]) | hashes[span(rows)]
            known, asked = marked(head), marked(others)  # the heads stand in the order of their groups, so theirs are sorted
            hit = known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked
            shared = np.add.reduceat(hit, np.cumsum(size[others]) - size[others], dtype=np.int64)
            similar = shared >= SIMILAR * (size[others] + size[mine] - shared) - 1e-9
            found.append(np.stack([mine[similar], others[similar]]))
            waiting[others[similar]], left[others[similar]] = True, False
        open_groups = np.bincount(group[left], minlength=len(ends)) > 0
        live = live[(waiting[live] | left[live]) & open_groups[group[live]]]
    return tuple(np.concatenate(found, axis=1)) if found else (none, none)


def _similar(docs: DataFrame) -> DataFrame:
    """Links (a, b) between keys of different lines that are similar."""
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            lines = split_lines(batch.column("text"))
            _, chosen = np.unique(lines.key[lines.full], return_index=True)
            chosen = np.flatnonzero(lines.full)[chosen]
            hashes, first = shingles(lines, chosen)
            yield pa.record_batch({"line": as_long(lines.key[chosen]), **packed(*band_keys(hashes, first))})

    def all_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.sort(unpacked(batch))
            part = (bands >> np.uint64(56)).astype(np.int32)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            numbers = pa.array((bands >> np.uint64(24)).astype(np.uint32).view(np.int32))
            yield pa.record_batch({"part": pa.array(part[starts]), "bands": pa.ListArray.from_arrays(pa.array([*starts, len(bands)], pa.int32()), numbers)})

    def repeated(table: pa.Table) -> pa.Table:
        numbers = np.sort(table["bands"].combine_chunks().flatten().to_numpy().view(np.uint32))
        starts = np.flatnonzero(np.diff(numbers, prepend=~numbers[:1]) != 0)
        count = np.diff(starts, append=len(numbers))
        bands = np.uint64(table["part"][0].as_py() << 56) | numbers[starts[count > 1]].astype(np.uint64) << np.uint64(24)
        return pa.table({"band": as_long(bands), "n": pa.array(count[count > 1])})

    longs = ", ".join(f"{c} long" for c in ["line", *KEYS, "sketch"])
    distinct = saved(docs.select("text").mapInArrow(signatures, longs).groupBy("line").agg(*(F.min(c).alias(c) for c in [*KEYS, "sketch"])))
    # Most bands have one line. Their numbers travel many to a row, which takes half the space of a row each.
    sizes = saved(distinct.select(KEYS).mapInArrow(all_bands, "part int, bands array<int>").groupBy("part").applyInArrow(repeated, "band long, n long"))
    shared = key_filter(sizes.select("band"))

    def members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = unpacked(batch)
            found = np.flatnonzero(may_hold(shared.value, bands))
            yield pa.record_batch({"band": as_long(bands[found]), **{c: batch.column(c).take(pa.array(found // BANDS)) for c in ["line", "sketch"]}})

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, groups = batch.columns
            line, sketch = groups.flatten().flatten()
            count = groups.value_lengths().to_numpy()
            root = possible_groups(sketch.to_numpy().view(np.uint64), np.repeat(np.cumsum(count), count))
            line = line.to_numpy()
            order = np.lexsort((line, root))
            starts = np.flatnonzero(np.diff(root[order], prepend=-1))
            size = np.diff(starts, append=len(order))
            kept = np.repeat(size, size) > 1
            part = part.take(pa.array(np.repeat(np.arange(len(count)), count)[order][kept]))
            yield pa.record_batch({"part": part, "first": pa.array(np.repeat(line[order][starts], size)[kept]), "line": pa.array(line[order][kept])})

    crowded = small_side(sizes.where(F.col("n") > GROUP).select("band", F.ceil(F.col("n") / GROUP).cast("int").alias("blocks")))
    members = distinct.mapInArrow(members_of, "band long, line long, sketch long").join(crowded, "band", "left")
    # Each line of a crowded band meets every other block, together with its own.
    members = members.withColumn("block", F.pmod(F.xxhash64("line"), F.coalesce("blocks", F.lit(1))).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))
    members = members.withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0)))))
    members = members.withColumn("part", F.when(F.col("blocks").isNull(), 0).otherwise(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))))
    groups = members.groupBy("band", "part").agg(F.collect_list(F.struct("line", "sketch")).alias("lines"))
    # Similar lines share several bands, but need only one comparison: groups with the same first line become one.
    groups = groups.where(F.size("lines") > 1).select("part", "lines").mapInArrow(narrowed, "part long, first long, line long")
    members = saved(groups.select(F.xxhash64("part", "first").alias("group"), "line").distinct())
    wanted = key_filter(members.select("line"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            lines = split_lines(batch.column("text"))
            keys, chosen = np.unique(lines.key, return_index=True)
            chosen = chosen[may_hold(wanted.value, keys)]
            data = lines.data.tobytes()
            yield pa.record_batch({"line": as_long(lines.key[chosen]), "words": pa.array([data[a:b] for a, b in zip(lines.start[chosen], lines.end[chosen])], pa.binary()).cast(pa.string())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            keys, words = groups.flatten().flatten()
            ends, cuts = np.cumsum(groups.value_lengths().to_numpy()), [0]
            # Groups are compared together, as many as hold about STEP_BYTES of text.
            size = np.diff(text_bytes(words)[1])
            piece = np.cumsum(np.add.reduceat(size, ends - groups.value_lengths().to_numpy())) // STEP_BYTES if len(ends) else ends
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(ends)]
            for low, high in zip(cuts, cuts[1:]):
                first = ends[low - 1] if low else 0
                if high > low:
                    a, b = linked_lines(words.slice(first, ends[high - 1] - first), ends[low:high] - first)
                    yield pa.record_batch({"a": keys.take(pa.array(a + first)), "b": keys.take(pa.array(b + first))})

    found = docs.select("text").mapInArrow(texts, "line long, words string").groupBy("line").agg(F.min("words").alias("words"))
    return members.join(found, "line").groupBy("group").agg(F.collect_list(F.struct("line", "words")).alias("lines")).select("lines").mapInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of the lines to remove: ``doc_id`` and ``at`` (line of the text, from 0).

    Lines of white space only are never removed.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            lines = split_lines(batch.column("text"))
            full = lines.full
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(lines.row[full])), "at": pa.array(lines.at[full]), "line": as_long(lines.key[full])})

    groups = connected_components(_similar(docs)).withColumnRenamed("node", "line")
    found = docs.select("doc_id", "text").mapInArrow(places, "doc_id long, at long, line long")
    first = found.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).join(groups, "line", "left").where("n > 1 or component is not null")
    first = saved(first.select("line", "first", F.coalesce("component", "line").alias("component")))
    keep = first.groupBy("component").agg(F.min("first").alias("keep"))
    return (
        found.join(first.join(keep, "component").select("line", "keep"), "line")
        .where(F.struct("doc_id", "at") != F.col("keep")).select("doc_id", F.col("at").cast("int").alias("at"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that nearly equal an earlier one.

    All columns stay. ``text`` keeps its other lines in order, joined by line feeds;
    a null text stays null and a document may end up empty. An added column,
    ``removed_lines``, counts what went; it takes the place of one with that name. Rows
    that share a doc_id lose each other's repeated lines too.
    """
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("at").alias("_places"))
    docs = docs.drop("removed_lines", "_places")
    text = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, places in zip(batch.column(text), batch.column(batch.num_columns - 1)):
                gone = set(places.as_py() or ())
                value = value.as_py()
                texts.append("\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone) if gone else value)
                counts.append(len(gone))
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(counts, pa.int32())], [*batch.schema.names[:-1], "removed_lines"])

    # Only documents that may lose lines meet the places; the others stay where they are.
    removed = saved(removed)
    losing, keyed = key_filter(removed.select(F.xxhash64("doc_id"))), docs.select("*", F.xxhash64("doc_id"))
    may = keyed.mapInArrow(lambda batches: sieve(batches, losing, True), docs.schema)
    cannot = keyed.mapInArrow(lambda batches: sieve(batches, losing, False), docs.schema)
    joined = may.join(removed, "doc_id", "left").select(*docs.columns, "_places")
    changed = joined.mapInArrow(cut, StructType([*docs.schema, StructField("removed_lines", IntegerType())]))
    return changed.unionByName(cannot.withColumn("removed_lines", F.lit(0)))
