"""Finds stretches of a text that repeat themselves with a fixed period, such as a menu copied in a loop.

The words of many documents form one sequence of letters, which is compressed
level by level: first every block of equal letters becomes one letter, then
every pair of a "left" and a "right" letter. Equal stretches are compressed in
the same way but for their borders, so the number of equal words from two places
on is read off in a few steps per level. A run of period q that goes on for
several periods covers a place of the grid 0, 3q, 6q, ... and the word one
period later; extending such pairs in both directions gives every run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipreg.llm.words import Words, mixed, split_words, steps, text_bytes, word_hashes

#: Pairs of places that are compared at once.
PAIRS = 1_000_000
RUNS = "array<struct<start: long, length: long, period: long>>"


class Level(NamedTuple):
    """Letters of one level, the letter of the next level that holds each, and where those begin (and the end)."""

    letters: np.ndarray
    parent: np.ndarray
    first: np.ndarray

    def reversed(self) -> Level:
        size, parents = len(self.letters), len(self.first) - 1
        return Level(self.letters[::-1], parents - 1 - self.parent[::-1], size - self.first[::-1])


def grammar(letters: np.ndarray) -> list[Level]:
    """Compresses the sequence to a single letter. A letter is a hash of what it stands for."""
    levels = []
    rounds = 0
    while len(letters) > 1:
        rounds += 1
        for blocks in (True, False):
            if blocks:
                begins = letters[1:] != letters[:-1]
            else:
                left = mixed(letters + np.uint64(rounds)) & np.uint64(1) > 0
                begins = ~left[:-1] | left[1:]
            first = np.concatenate([[0], np.flatnonzero(begins) + 1, [len(letters)]])
            sizes = np.diff(first)
            if len(sizes) == len(letters):
                continue
            levels.append(Level(letters, np.repeat(np.arange(len(sizes)), sizes), first))
            content = sizes.astype(np.uint64) if blocks else letters[first[1:] - 1]
            whole = mixed(letters[first[:-1]] * np.uint64(0xD6E8FEB86659FD93) + content * np.uint64(0xA0761D6478BD642F) + np.uint64(blocks))
            letters = np.where(sizes > 1, whole, letters[first[:-1]])
    return levels


def common_length(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many letters are equal from the places i and j on.

    No two places may be equal, and a letter that stands nowhere else must end the sequence.
    """
    p, q = i.copy(), j.copy()
    height = np.zeros(len(i), np.int64)
    live = np.arange(len(i))
    for k, (letters, parent, first) in enumerate(levels):
        # Climb while both sides agree; a side inside a larger letter first reads on to that letter's end.
        a, b = p[live], q[live]
        above_a, above_b = parent[a], parent[b]
        rest_a, rest_b = first[above_a + 1] - a, first[above_b + 1] - b
        equal = letters[a] == letters[b]
        inside = (first[above_a] != a) | (first[above_b] != b)
        climbs = equal & (~inside | (rest_a == rest_b))
        step = np.where(equal & inside, np.minimum(rest_a, rest_b), 0)
        p[live] = np.where(climbs, above_a + inside, a + step)
        q[live] = np.where(climbs, above_b + inside, b + step)
        height[live] = k
        live = live[climbs]
        if not len(live):
            break
    for k in range(int(height.max(initial=0)) - 1, -1, -1):
        # Descend: different letters may still begin alike.
        letters, _, first = levels[k]
        live = np.flatnonzero(height > k)
        a, b = first[p[live]], first[q[live]]
        sizes = np.minimum(first[p[live] + 1] - a, first[q[live] + 1] - b)
        # Two pairs with the same first letter differ in the second; blocks of one letter differ in length.
        sizes = np.where((sizes == 2) & (letters[a] != letters[np.minimum(a + 1, len(letters) - 1)]), 1, sizes)
        step = np.where(letters[a] == letters[b], sizes, 0)
        p[live], q[live] = a + step, b + step
    return p - i


def _grid(size: int, longest: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of the grid, in pieces of about PAIRS."""
    every = np.arange(1, longest + 1)
    counts = (size - 1 - every) // ((periods - 1) * every) + 1
    piece = np.cumsum(counts) // PAIRS
    for some in np.split(every, np.flatnonzero(np.diff(piece)) + 1):
        count = counts[some - 1]
        period = np.repeat(some, count)
        k = np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)
        yield k * (periods - 1) * period, period


def runs(words: Words, words_least: int, periods: int) -> np.ndarray:
    """Row, start, length and period of each run, in this order."""
    sizes = np.diff(words.first)
    # A letter of its own before, between and after the rows keeps runs and comparisons within a row.
    place = np.arange(len(words.start)) + words.row + 1
    letters = np.empty(len(words.start) + len(sizes) + 1, np.uint64)
    letters[words.first + np.arange(len(sizes) + 1)] = mixed(np.arange(1, len(sizes) + 2, dtype=np.uint64))
    letters[place] = word_hashes(words)
    longest = int(sizes.max(initial=0)) // periods
    if not longest:
        return np.zeros((0, 4), np.int64)
    levels = grammar(letters)
    back = [level.reversed() for level in levels]
    found = []
    for at, period in _grid(len(letters), longest, periods):
        alike = letters[at] == letters[at + period]
        at, period = at[alike], period[alike]
        end = at + period + common_length(levels, at, at + period)
        start = at - common_length(back, len(letters) - at, len(letters) - at - period)
        good = end - start >= np.maximum(words_least, periods * period)
        found.append(np.stack([start[good], end[good], period[good]]))
    start, end, period = np.concatenate(found, axis=1)
    # A multiple of the smallest period finds the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    row = np.searchsorted(words.first + np.arange(len(sizes) + 1), start) - 1
    found = np.stack([row, start - words.first[row] - row - 1, end - start, period], axis=1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    start, size, row = words.start[keep], (words.end - words.start)[keep], words.row[keep]
    space = np.zeros(len(row), np.int64)
    space[1:] = row[1:] == row[:-1]
    ends = np.cumsum(size + space)
    out = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(ends - size, size) + within] = words.data[np.repeat(start, size) + within]
    offsets = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def without_periodic_runs(docs: DataFrame, words_least: int = 6, periods: int = 4) -> DataFrame:
    """Keeps the first period of every stretch that repeats itself.

    A run is a stretch with a smallest period of q words (words q apart are
    equal), at least ``words_least`` words and ``periods`` periods long, which no
    neighbouring word extends. Columns: ``doc_id``, ``runs`` (start from 0,
    length and period in words, ordered by start, then period) and ``text``: the
    words that no run holds after its first period, joined by one space.

    A word is anything between ASCII white space. Null and empty texts have no
    runs and an empty text. Every row stands for itself, also if ids repeat.
    Long texts are never cut; memory grows with the longest one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            words = split_words(*text_bytes(batch.column("text")))
            row, start, length, period = runs(words, words_least, periods).T
            first = words.first[row] + start
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"]),
            )
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "runs": lists, "text": joined(words, np.cumsum(change[:-1]) == 0)})

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, runs {RUNS}, text string")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with most periods, and digests of all runs and of the text left.

    Of runs with equally many periods the first counts; without runs its columns
    are null. The digest of the runs covers a line ``start,length,period`` for each.
    """
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    line = lambda run: F.concat_ws(",", *(run[x].cast("string") for x in ("start", "length", "period")))
    found = without_periodic_runs(docs)
    return found.withColumn("most", F.when(F.size("runs") > 0, F.aggregate("runs", F.col("runs")[0], more))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        _digest(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")).alias("runs_sha256"),
        _digest(F.col("text")).alias("collapsed_sha256"),
    )
