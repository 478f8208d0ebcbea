"""Finds passages of benchmark items in documents, even with some words replaced.

A seed is a hash of the words at fixed places of a short stretch; the places
between do not count, so a replaced word breaks only some of the seeds over it.
Seeds that a document and an item share put the two in line, and the aligned
words around them are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipreg.llm.words import Words, mixed, split_words, steps, text_bytes, word_hashes

#: Places that count (1) in each seed, and the words that an item must have for the seed to be used on it.
MASKS = {"11011001011": (11, None), "11100101101": (11, None), "10110111001": (11, None), "1111111": (7, None)}
#: Seeds for items of few words, where a replaced word leaves no longer stretch. Items of up to three words must stand there whole.
SHORT_MASKS = {"1111": (4, 12), "11011": (5, 12), "10111": (5, 5), "11101": (5, 5), "111": (3, 3), "11": (2, 2), "1": (1, 1)}
#: Words of benchmark text that go to all tasks at once; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000
#: A passage is this many aligned words (a shorter item: all of it), of which this share is equal.
PASSAGE, EQUAL = 13, 0.8
_TABLE_BITS = 24
_KEEP = np.array([b for b in range(256) if b >= 128 or chr(b).isalnum() or b in (9, 10, 11, 12, 13, 32)])


class Seeds(NamedTuple):
    """A benchmark block: its items' words end to end, and the masks in use with their sorted seeds and places."""

    item_ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    item: np.ndarray
    seeds: list[tuple[str, np.ndarray, np.ndarray]]
    table: np.ndarray


def plain_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words without ASCII punctuation, and their hashes."""
    data, offsets = text_bytes(column)
    keep = np.zeros(256, bool)
    keep[_KEEP] = True
    kept = keep[data]
    words = split_words(data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets])
    return words, word_hashes(words)


def _seeds(hashes: np.ndarray, row: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and the places where they start; none reaches over the end of a row."""
    count = max(0, len(hashes) - len(mask) + 1)
    out = np.zeros(count, np.uint64)
    for i in (i for i, c in enumerate(mask) if c == "1"):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i: i + count]
    place = np.flatnonzero(row[:count] == row[len(mask) - 1:][:count])
    return mixed(out[place]), place


def _block(rows: list) -> Seeds:
    words, hashes = plain_words(pa.array([r.text for r in rows], pa.string()))
    table, seeds = np.zeros(1 << _TABLE_BITS, bool), []
    size = np.diff(words.first)[words.row]
    for mask, (least, most) in (MASKS | SHORT_MASKS).items():
        found, place = _seeds(hashes, words.row, mask)
        fits = (size[place] >= least) & (size[place] <= (most or size[place]))
        found, place = found[fits], place[fits]
        if len(found):
            table[found >> np.uint64(64 - _TABLE_BITS)] = True
            order = np.argsort(found, kind="stable")
            seeds.append((mask, found[order], place[order]))
    return Seeds(np.array([r.item_id for r in rows], np.int64), words.first, hashes, words.row, seeds, np.packbits(table))


def _overlaps(words: Words, hashes: np.ndarray, block: Seeds) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, first word in the row, length and equal words of each passage."""
    lines = [np.zeros((3, 0), np.int64)]
    table = np.unpackbits(block.table).view(bool)
    for mask, known, places in block.seeds:
        found, place = _seeds(hashes, words.row, mask)
        hit = table[found >> np.uint64(64 - _TABLE_BITS)]
        found, place = found[hit], place[hit]
        low, high = np.searchsorted(known, found), np.searchsorted(known, found, "right")
        count = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        theirs = places[at]
        item = block.item[theirs]
        lines.append(np.stack([np.repeat(place, count) - (theirs - block.first[item]), item, words.row[np.repeat(place, count)]]))
    for start, item, row in np.unique(np.concatenate(lines, axis=1), axis=1).T:
        a, b = block.first[item], block.first[item + 1]
        low, high = max(start, words.first[row]), min(start + b - a, words.first[row + 1])
        equal = hashes[low:high] == block.words[a + low - start: a + high - start]
        size = min(PASSAGE, b - a)
        if high - low < size:
            continue
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(sums[size:] - sums[:-size] >= EQUAL * size)
        if len(good):
            first, last = good[0], good[-1] + size
            yield row, item, low + first - words.first[row], last - first, sums[last] - sums[first]


def _blocks(benchmark: DataFrame) -> Iterator:
    """Broadcasts the different item texts in blocks of bounded size; equal texts count as the smallest id."""
    items = (
        benchmark.where("text is not null").groupBy(F.lower("text").alias("text")).agg(F.min("item_id").alias("item_id"))
        .withColumn("words", F.length("text") / 4)
    )
    count = int((items.agg(F.sum("words")).first()[0] or 0) // BLOCK_WORDS) + 1
    for i in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).select("item_id", "text").collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast(_block(rows))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each place where a document holds a passage of a benchmark item.

    Columns: ``doc_id, item_id, first_word, n_words, n_equal``, counted in words
    without punctuation and case. Of items with equal texts, the smallest
    item_id stands for all. Null and empty texts hold no passage, and items
    without words are found nowhere.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        def find(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches):
                words, hashes = plain_words(batch.column(batch.num_columns - 1))
                rows = np.array(list(_overlaps(words, hashes, block.value)), np.int64).reshape(-1, 5)
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(rows[:, 0])), pa.array(block.value.item_ids[rows[:, 1]]), *(pa.array(rows[:, i]) for i in (2, 3, 4))],
                    ["doc_id", "item_id", "first_word", "n_words", "n_equal"],
                )

        result = result.unionByName(docs.select("doc_id", F.lower("text")).mapInArrow(find, schema))
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item, unchanged."""
    columns, schema = list(range(len(docs.columns))), docs.schema
    for block in _blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches):
                words, hashes = plain_words(batch.column(batch.num_columns - 1))
                keep = np.ones(batch.num_rows, bool)
                keep[[x[0] for x in _overlaps(words, hashes, block.value)]] = False
                yield batch.select(columns).filter(pa.array(keep))

        docs = docs.select("*", F.lower("text")).mapInArrow(clean, schema)
    return docs
