"""Text quality from positive examples and unlabelled text.

A linear model on the look of a text is trained with the non-negative
unbiased risk: the unlabelled texts stand in for the bad ones after the share
that good ones must have among them is taken off, and that remainder may not
fall below zero. Training takes a bounded sample; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipreg.llm.words import split_words, steps, text_bytes, word_hashes

#: Most positive and most unlabelled texts, on average, that the model is fitted to.
SAMPLE_ROWS = 20_000
#: Kinds of bytes whose share in a text is looked at.
BYTE_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,", "line": b"\n",
              "bar": b"|", "mark": b"!?", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "quote": b"\"'():;-"}
FEATURES = len(BYTE_KINDS) + 6


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_widened((features - self.mean) / self.scale) @ self.weights, -30, 30)))


def text_features(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text; null is like empty."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    hashes = word_hashes(words)
    per_row = lambda flags, ends: np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])
    share = lambda part, whole: np.log((part + 0.05) / (whole + 10.0))
    size, count = np.diff(offsets), np.diff(words.first)
    columns = []
    for kind in BYTE_KINDS.values():
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(share(per_row(table[data], offsets), size))
    same = lambda gap: np.concatenate([np.zeros(min(gap, len(hashes)), bool), (hashes[gap:] == hashes[:-gap]) & (words.row[gap:] == words.row[:-gap])])
    order = np.lexsort((hashes, words.row))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (words.row[order][1:] != words.row[order][:-1])
    lengths = words.end - words.start
    columns += [share(per_row(same(1), words.first), count), share(per_row(same(2), words.first), count),
                share(count - per_row(fresh, words.first), count), np.log1p(count), share(per_row(lengths > 14, words.first), count),
                per_row(lengths, words.first) / np.maximum(count, 1)]
    return np.stack(columns, axis=1).astype(float)


def _widened(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -8, 8)
    return np.concatenate([np.ones((len(x), 1)), x, x * x / 4], axis=1)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Minimises the non-negative risk of a logistic model by gradient steps."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, web = (_widened((x - mean) / scale) for x in (positive, unlabelled))
    weights = np.zeros(good.shape[1])
    drift, spread = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, rounds + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, web))
        as_bad = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        slope_bad = u @ web / len(web) - prior * (p @ good) / len(good)
        if as_bad >= 0:
            slope = prior * ((p - 1) @ good) / len(good) + slope_bad + decay * weights
        else:  # the remainder went below zero, which only overfitting explains: step back
            slope = -slope_bad
        drift, spread = 0.9 * drift + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights = weights - rate * (drift / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.999**i)) + 1e-8)
    return Model(mean, scale, weights)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fits the model to labelled good texts and to a sample of all texts; None without good texts.

    The share of good texts is estimated from the labels that are not held out.
    About ``sample_rows`` texts of each kind are read, picked by a hash of the id.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    marked, good = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    if not good:
        return None
    pick = lambda rows: F.pmod(F.xxhash64(F.lit(8), "doc_id"), F.lit(1 << 30)) < int(min(1.0, sample_rows / max(rows, 1)) * (1 << 30))
    trusted = known.where((F.col("quality") == 1) & pick(good)).select("doc_id").distinct().withColumn("trusted", F.lit(True))
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
        .withColumn("web", ~held_out(F.col("doc_id")) & pick(docs.count())).where("trusted or web")
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = text_features(batch.column("text"))
            yield pa.record_batch({"trusted": batch.column("trusted"), "web": batch.column("web"), "x": pa.array(list(found), pa.list_(pa.float64()))})

    rows = sample.select("text", "trusted", "web").mapInArrow(features, "trusted boolean, web boolean, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, FEATURES)
    chosen = lambda name: x[rows[name].fill_null(False).to_numpy()]
    if not len(chosen("trusted")) or not len(chosen("web")):
        return None
    return fit(chosen("trusted"), chosen("web"), min(0.98, good / marked))


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each document; without a model all score 1."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = model.scores(text_features(batch.column("text"))) if model else np.ones(batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(found)})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; predicted is 1 from a score of ``least``.

    Null and empty texts are scored like any other. Without a label for a good
    text nothing is learned and every document scores 1.
    """
    return scored(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, unchanged."""
    model = train(docs, labels)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            yield batch.filter(pa.array(model.scores(text_features(batch.column("text"))) >= least))

    return docs.mapInArrow(keep, docs.schema)
