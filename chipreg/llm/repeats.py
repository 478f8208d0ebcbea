"""Removes passages that repeat earlier text, by parsing documents against the corpus.

As in relative Lempel-Ziv compression, each document is written as factors:
stretches that also stand in the reference, here everything earlier in the
corpus. The reference is indexed by blocks of ``window`` words, each with the first
place where it stands. A factor begins at the first block with an earlier place and
goes on greedily for as long as that place's text does; the next factor begins where
it ends. A block across the border of two factors may have been seen before too,
so each is looked up by itself.

To look up fewer blocks, they are taken together. Of the short runs of words in a
block, the one with the smallest hash is its mark. Neighbouring blocks share a mark
and form a stretch; equal blocks have equal marks in the same place. A mark that
comes once in the corpus needs no lookup. Where all stretches of a mark are equal,
whole stretches are looked up, and else their single blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipreg.llm.shared import as_long, key_filter, may_hold, saved, sieve
from chipreg.llm.words import joint_hashes, run_hashes, split_words, steps, text_bytes, word_hashes

#: Words of the runs that mark a block.
RUN = 8
#: A piece's place is one number, which is short to write: its first word, and in the last bits how many blocks it has.
_COUNT_BITS = 24
#: Marks are written without their last bits. Different marks that become equal cost a few more lookups, and no repeats.
_CUT = np.uint64(16)


class Stretches(NamedTuple):
    """Neighbouring blocks with one mark: the mark, the row, the first word of the first block, and how many blocks."""

    mark: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    #: Hashes of all words of the batch, and the place of each row's first word.
    words: np.ndarray
    first: np.ndarray


def marked_stretches(batch: pa.RecordBatch, window: int) -> Stretches:
    words = split_words(*text_bytes(batch.column("text")))
    hashes = word_hashes(words)
    size = min(RUN, window)
    low, width, have = run_hashes(hashes, size), window - size + 1, 1
    place = np.arange(len(low))
    while have < width:  # the minimum over twice as many places each time
        step = min(have, width - have)
        right = low[step:] < low[:-step]
        low, place = np.where(right, low[step:], low[:-step]), np.where(right, place[step:], place[:-step])
        have += step
    blocks = np.flatnonzero(words.row[: len(low)] == words.row[window - 1:][: len(low)])
    new = np.flatnonzero(np.diff(place[blocks], prepend=-1))
    start = blocks[new]
    return Stretches(low[start], words.row[start], start, np.diff(new, append=len(blocks)), hashes, words.first)


def repeated_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Blocks whose words also stand earlier, and the first place where they do.

    Columns: ``doc_id, place`` (the first word, from 0, and the number of blocks from
    there on) and ``source_id, source_place``. Earlier is a smaller doc_id, or an earlier start in
    the same document. A text that comes again under the same id is not a repeat.
    """
    docs = docs.select("doc_id", "text")

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = marked_stretches(batch, window)
            yield pa.record_batch({"mark": as_long(found.mark >> _CUT << _CUT), "key": as_long(joint_hashes(found.words, found.start, found.start + found.count + window - 1))})

    common = saved(
        docs.mapInArrow(marks, "mark long, key long").groupBy("mark").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        .where("n > 1").select("mark", (F.col("low") != F.col("high")).alias("varied"))
    )
    known, varied = key_filter(common.select("mark")), key_filter(common.where("varied").select("mark"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = marked_stretches(batch, window)
            again = np.flatnonzero(may_hold(known.value, found.mark))
            single = may_hold(varied.value, found.mark[again])
            # A stretch becomes as many pieces as it has blocks, or one piece.
            parts = np.where(single, found.count[again], 1)
            offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, row = np.repeat(found.start[again], parts) + offset, np.repeat(found.row[again], parts)
            count = np.repeat(np.where(single, 1, found.count[again]), parts)
            yield pa.record_batch({
                "key": as_long(joint_hashes(found.words, start, start + count + window - 1)), "doc_id": batch.column("doc_id").take(pa.array(row)),
                "place": pa.array(start - found.first[row] << _COUNT_BITS | count),
            })

    found = docs.mapInArrow(pieces, "key long, doc_id long, place long")  # quicker to find twice than to write
    # The first place of each key is found before the shuffle as far as possible, so that a frequent passage is no hot key.
    piece = F.struct("doc_id", "place")
    first = found.groupBy("key").agg(F.min(piece).alias("source"))
    return found.join(first, "key").where(piece != F.col("source")).select("doc_id", "place", F.col("source.doc_id").alias("source_id"), F.col("source.place").alias("source_place"))


class Factors(NamedTuple):
    """Factors of many documents: row, start and end in words, and the place of the same words earlier."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_id: np.ndarray
    source_at: np.ndarray


def parse(row: np.ndarray, at: np.ndarray, n: np.ndarray, source_id: np.ndarray, source_at: np.ndarray, window: int) -> Factors:
    """Joins repeated blocks to factors, greedily from the start of each row.

    A factor goes on while the next block's source follows on its own. Factors do
    not overlap: each begins where the one before it ends, or later.
    """
    order = np.lexsort((at, row))
    row, at, n, source_id, source_at = (x[order] for x in (row, at, n, source_id, source_at))
    follows = (np.diff(row) == 0) & (at[1:] == (at + n)[:-1]) & (np.diff(source_id) == 0) & (np.diff(source_at - at) == 0)
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(row)), bool), ~follows]))
    lasts = np.append(begins[1:], len(row))[: len(begins)] - 1
    row, start, end = row[begins], at[begins], (at + n)[lasts] + window - 1
    before = np.where(np.diff(row, prepend=-1) == 0, np.roll(end, 1), 0)
    cut = np.maximum(start, before)
    return Factors(row, cut, end, source_id[begins], source_at[begins] + cut - start)


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cuts every stretch of at least ``window`` words that stands earlier in the corpus.

    Columns: ``doc_id, n_words, n_removed, kept`` (the other words, joined by one
    space) and ``factors``: start and end of each factor, in words from 0, and the document
    and word where its source starts. What repeats is judged on the given texts, not
    on what is left of them. Null and empty texts have no words. Ids should be unique;
    rows that share one lose the union of their stretches.
    """
    found = F.collect_list(F.struct("place", "source_id", "source_place"))
    repeated = saved(repeated_blocks(docs, window).groupBy("doc_id").agg(found.alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            lists = batch.column("found")
            place, source_id, source_place = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            count = lists.value_lengths().fill_null(0).to_numpy()
            at, n, source_at = place >> _COUNT_BITS, place & (1 << _COUNT_BITS) - 1, source_place >> _COUNT_BITS
            parsed = parse(np.repeat(np.arange(batch.num_rows), count), at, n, source_id, source_at, window)
            edge = np.searchsorted(parsed.row, np.arange(batch.num_rows + 1))
            starts, ends = parsed.start.tolist(), parsed.end.tolist()
            sizes, texts = [], []
            for text, low, high in zip(batch.column("text"), edge.tolist(), edge[1:].tolist()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                kept, done = [], 0
                for i in range(low, high):
                    kept += words[done:starts[i]]
                    done = ends[i]
                kept += words[done:]
                sizes.append((len(words), len(words) - len(kept)))
                texts.append(b" ".join(kept))
            sizes = np.array(sizes, np.int64).reshape(-1, 2)
            factors = pa.StructArray.from_arrays([pa.array(x) for x in parsed[1:]], ["start", "end", "source_id", "source_at"])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes[:, 0]), "n_removed": pa.array(sizes[:, 1]),
                                   "kept": pa.array(texts, pa.binary()).cast(pa.string()), "factors": pa.ListArray.from_arrays(pa.array(edge, pa.int32()), factors)})

    # Only documents that may have repeats are shuffled to meet them.
    columns = "doc_id long, n_words long, n_removed long, kept string, factors array<struct<start: long, end: long, source_id: long, source_at: long>>"
    docs, key = docs.select("doc_id", "text"), F.xxhash64("doc_id")
    having = key_filter(repeated.select(key))
    may = docs.select("*", key).mapInArrow(lambda batches: sieve(batches, having, True), docs.schema)
    others = docs.select("*", F.lit(None).cast(repeated.schema["found"].dataType).alias("found"), key)
    return (
        may.join(repeated, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(cut, columns)
        .unionByName(others.mapInArrow(lambda batches: cut(sieve(batches, having, False)), columns))
    )
