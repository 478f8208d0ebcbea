"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

The 64 bits of a fingerprint are three segments. If two fingerprints differ in
at most two bits, some segment is equal and every other differs in at most two.
The binary Golay code of 23 bits has a codeword within three bits of any word.
A segment's keys are the codewords nearest to it and to each of its one-bit
neighbours, one or six in all; segments that differ in up to two bits have a
neighbour, and so a key, in common. Joining on one segment's codeword and the
next segment's exact bits therefore finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipreg.llm.shared import as_long, connected_components, saved

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The Golay code's generator polynomial.
GENERATOR = 0xC75
#: Fingerprints with one key that are compared in pairs; more are linked through their one-bit neighbours.
PAIRED = 64
_SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the shingles of a text's words, A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    ones, count = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, count, _SHINGLES):
        part = words[at: min(at + _SHINGLES, count) + shingle - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GENERATOR << bit - 11), out)
    return out


def _nearest_errors() -> np.ndarray:
    """For each remainder, the only pattern of up to three wrong bits that leaves it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Codeword indices of 23-bit words and their one-bit neighbours: 24 in a row, repeats as -1."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    keys = np.sort((near ^ _nearest_errors()[_syndromes(near)]) >> 11, axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def _join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        bits = prints.view(np.uint64)
        parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i in range(3):
            keys = golay_keys(parts[i])
            row, column = np.nonzero(keys >= 0)
            joined = (keys[row, column] << 24 | parts[(i + 1) % 3][row]) << 2 | i
            yield pa.record_batch({"key": pa.array(joined), "fp": pa.array(prints[row])})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different fingerprints with at most two differing bits.

    ``prints`` has one long column ``fp`` without repeats. Not every close pair is
    listed, but each is connected through listed ones.
    """
    keys = saved(prints.mapInArrow(_join_keys, "key long, fp long"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys = saved(keys.join(shared, "key"))
    apart = lambda a, b: F.bit_count(a.bitwiseXOR(b))
    pairs = (
        keys.where(F.col("n") <= PAIRED).groupBy("key").agg(F.collect_list("fp").alias("near"))
        .select("near", F.explode("near").alias("a"))
        .select("a", F.explode(F.filter("near", lambda b: (b < F.col("a")) & (apart(b, F.col("a")) <= 2))).alias("b"))
    )
    # Within two bits of each other means a common one-bit neighbour, and no word has more than 65 of those.
    flips = F.array(*[F.lit(x) for x in [0, *(1 << i for i in range(63)), -(1 << 63)]])
    crowded = (
        keys.where(F.col("n") > PAIRED).select("fp").distinct()
        .select("fp", F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("near"))
        .groupBy("near").agg(F.collect_list("fp").alias("all")).where(F.size("all") > 1)
        .select(F.array_min("all").alias("b"), F.explode("all").alias("a")).where("a != b").select("a", "b")
    )
    return pairs.unionByName(crowded)


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The group of near-duplicates of each document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``bits`` (0 to 2) bits are linked;
    ``component_id`` is the smallest doc_id that links reach. Null texts and
    texts without words have fingerprint 0 and are linked like any other.
    Rows that repeat a doc_id each get a row.
    """
    if not 0 <= bits <= 2:
        raise ValueError("the code finds fingerprints with up to two differing bits")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fp": as_long(found)})

    found = saved(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(prints, "doc_id long, fp long"))
    different = saved(found.groupBy("fp").agg(F.min("doc_id").alias("least")))
    links = fingerprint_links(different.select("fp")).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits) if bits else None
    if links is None:
        groups = different.select("fp", F.col("least").alias("component_id"))
    else:
        joined = different.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
        least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
        groups = joined.join(least, "component").select("fp", "component_id")
    return found.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
