"""Finds the documents that match each of a set of query texts best, by the terms they share.

Every part of the corpus keeps, for each term, the list of its documents by
falling impact (what the term adds to a document's score). The lists of a query
are read from the top, side by side. What has been read of a document bounds its
score from below; the next unread impacts of the other lists bound it from above.
Reading stops once no document can enter or leave the best and their scores are
final. The best of all parts are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chipreg.llm.shared import saved
from chipreg.llm.words import Words, split_words, steps, text_bytes, word_hashes

#: Characters of query text whose terms go to all tasks at once; more queries take several passes.
BLOCK_CHARACTERS = 20_000_000
#: List entries that a task searches at once, but for a single longer document.
PART_ENTRIES = 2_000_000
#: Entries read of each list before the bounds are first compared.
FIRST_READ = 64
#: Groups in which results are merged before the last merge, so that its size does not grow with the corpus.
MERGE_GROUPS = 64
#: What each byte counts as: ASCII letters in lower case, digits and all other characters as themselves, the rest as white space.
_TERM = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class Queries(NamedTuple):
    """Sorted hashes of all terms; each query's id and the places of its terms in them."""

    terms: np.ndarray
    ids: list
    places: list[np.ndarray]


def terms(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The terms of each row and their 64-bit hashes, by which terms are told apart."""
    data, offsets = text_bytes(column)
    words = split_words(_TERM[data], offsets)
    return words, word_hashes(words)


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size; the texts of one id make one query."""
    queries = queries.where("text is not null").distinct()
    count = int((queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS) + 1
    for i in range(count):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == i).collect()
        words, hashes = terms(pa.array([r.text for r in rows], pa.string()))
        known = np.unique(hashes)
        if not len(known):
            continue
        found = {}
        for row, (first, end) in zip(rows, zip(words.first, words.first[1:])):
            found.setdefault(row.item_id, []).append(np.searchsorted(known, hashes[first:end]))
        yield Queries(known, list(found), [np.unique(np.concatenate(x)) for x in found.values()])


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def best_of_part(lists: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray, size: int, ids: np.ndarray, keep: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of one query in one part, and their scores.

    ``lists`` holds documents and impacts, those of each term together by falling
    impact; the query's lists lie from ``start`` to ``end``. Documents below
    ``least`` cannot be among the best.
    """
    doc, impact = lists
    start, end = start[end > start], end[end > start]
    depth = FIRST_READ
    while True:
        read = np.minimum(start + depth, end)
        following = np.where(read < end, impact[np.minimum(read, end - 1)], 0)
        seen = _ranges(start, read)
        low = np.bincount(doc[seen], impact[seen], size)
        high = low + following.sum() - np.bincount(doc[seen], np.repeat(following, read - start), size)
        bar = max(least, np.partition(low, -keep)[-keep]) if size > keep else least
        if following.sum() < bar or (read == end).all():
            break
        depth *= 4
    # No unread document can enter. Read on for those whose score is still open; at the lists' ends it is final.
    able = (high >= bar) & (high > 0)
    unsure = able & (high > low)
    score = low
    if unsure.any():
        rest = _ranges(read, end)
        rest = rest[unsure[doc[rest]]]
        score = low + np.bincount(doc[rest], impact[rest], size)
    able = np.flatnonzero(able & (score > 0))
    able = able[np.lexsort((ids[able], -score[able]))[:keep]]
    return able, score[able]


def _counted(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document's number of terms, and how often each query term occurs in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            words, hashes = terms(batch.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            pair, times = np.unique(words.row[hit] * len(known) + place[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(known)), pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(np.diff(words.first)),
                "term": pa.ListArray.from_arrays(offsets, pa.array(pair % len(known), pa.int32())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
            })

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, term array<int>, times array<int>")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, entries = [], 0
    for batch in batches:
        for row in range(0, batch.num_rows, 1000):
            piece = batch.slice(row, 1000)
            held.append(piece)
            entries += len(piece.column("term").flatten())
            if entries >= PART_ENTRIES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def best_documents(docs: DataFrame, queries: DataFrame, keep: int = 50) -> DataFrame:
    """The ``keep`` documents with the highest score above 0 for each query.

    ``queries`` has ``item_id`` and ``text``. Columns: ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``; equal scores rank by doc_id. A term is a run of
    letters, digits and characters beyond ASCII; only A-Z ignore case. A rare
    term weighs more; repeats in a document add less and less, and count less in
    long documents. A query's repeated terms count once, as do all texts of
    one query id together. Null and empty texts have no terms, match nothing
    and do not count as documents. Rows that share a doc_id rank one by one.
    """
    schema = "item_id long, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _query_blocks(queries.select("item_id", "text")):
        counted = saved(_counted(docs, block.terms))
        documents, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        spread = np.zeros(len(block.terms), np.int64)
        for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            spread[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)

        def search(batches: Iterator[pa.RecordBatch], block=block, weight=weight, documents=documents, total=total) -> Iterator[pa.RecordBatch]:
            item_ids = pa.array(block.ids, pa.int64())
            best = np.zeros((len(block.ids), keep))
            for part in _parts(batches):
                ids, n = part["doc_id"].to_numpy(), part["n"].to_numpy()
                sizes = part["term"].combine_chunks().value_lengths().to_numpy()
                term, times = (part[x].combine_chunks().flatten().to_numpy().astype(np.int64) for x in ("term", "times"))
                length = np.repeat(50 + 50 * n * documents // max(total, 1), sizes)
                impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length))
                order = np.lexsort((-impact, term))
                lists = np.repeat(np.arange(len(n)), sizes)[order], impact[order]
                first = np.searchsorted(term[order], np.arange(len(weight) + 1))
                found = []
                for i, places in enumerate(block.places):
                    rows, scores = best_of_part(lists, first[places], first[places + 1], len(n), ids, keep, best[i, 0])
                    best[i] = np.sort(np.concatenate([best[i], scores]))[-keep:]
                    found.append(np.stack([np.full(len(rows), i), rows, scores.astype(np.int64)]))
                query, rows, scores = np.concatenate(found, axis=1)
                yield pa.record_batch({"item_id": item_ids.take(pa.array(query)), "doc_id": pa.array(ids[rows]), "score": pa.array(scores)})

        found = found.unionByName(counted.mapInArrow(search, schema))
    found = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    for group in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return found.select("item_id", "rank", "doc_id", "score")
