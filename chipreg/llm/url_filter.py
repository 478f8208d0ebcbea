"""Blocks or allows web addresses by hand-written rules and, where none fits, by what the address looks like.

The look is judged by a logistic regression on hashed character n-grams of host
and path, trained on a small table of addresses with known verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipreg.llm.words import run_hashes, steps, text_bytes

#: Lengths of the n-grams in bytes, and the bits of the buckets they are hashed to.
GRAMS, BUCKET_BITS = (3, 4, 5), 18
#: Most labelled addresses, on average, that the model is fitted to.
SAMPLE_ROWS = 50_000
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


class Look(NamedTuple):
    """The different n-grams of some addresses: the row and the bucket of each."""

    row: np.ndarray
    bucket: np.ndarray

    def sums(self, weights: np.ndarray, rows: int) -> np.ndarray:
        return np.bincount(self.row, weights[self.bucket], rows)


def look(hosts: pa.Array, paths: pa.Array) -> Look:
    found = []
    for part, column in enumerate((hosts, paths)):
        data, offsets = text_bytes(column)
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        for n in GRAMS:
            grams = run_hashes(data + np.uint64(1 + 256 * part), n)
            inside = row[:len(grams)] == row[n - 1:][:len(grams)]
            found.append((row[:len(grams)][inside] << BUCKET_BITS) + (grams[inside] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return Look(both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1))


def _likeness(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def train(labelled: DataFrame, rounds: int = 400, rate: float = 1.0, decay: float = 1e-3) -> np.ndarray:
    """The weight of each bucket, and last that of every address, learned from ``url`` and ``verdict``.

    The verdicts are ``block`` and ``allow``; each kind has the same say, however
    many rows it has. Rows with nulls are left out. If there are more rows than
    SAMPLE_ROWS, a sample by hash of the address is used.
    """
    host, path = url_parts(F.col("url"))
    known = labelled.where("url is not null and verdict is not null")
    share = min(1.0, SAMPLE_ROWS / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = picked.select(_edged(host).alias("host"), path.alias("path"), (F.col("verdict") == "block").alias("blocked")).orderBy("host", "path").toArrow().combine_chunks()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    blocked = np.asarray(rows["blocked"]).astype(float)
    if not 0 < blocked.sum() < len(blocked):
        weights[-1] = 1 if blocked.any() else -1
        return weights
    seen = look(*(rows[x].combine_chunks() for x in ("host", "path")))
    say = np.where(blocked > 0, 1 / blocked.sum(), 1 / (1 - blocked).sum()) / 2
    for _ in range(rounds):
        error = say * (_likeness(seen.sums(weights, len(blocked)) + weights[-1]) - blocked)
        slope = np.bincount(seen.bucket, error[seen.row], len(weights)) + decay * weights
        slope[-1] = error.sum()
        weights -= rate * slope
    return weights


def _edged(host: Column) -> Column:
    """Marks where the labels of a host begin and end."""
    return F.concat(F.lit("."), host, F.lit("."))


def judged_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, score, verdict`` for every page.

    The longest rule that fits (host and path together; of equal ones the first
    given) decides. ``rule`` is null if none fits; then the address is blocked if
    ``score``, its likeness to blocked addresses from 0 to 1, is at least 0.5.
    Null and malformed addresses have an empty host and path, fit no rule and
    get the score of an address without features.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path))[::-1]:
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    weights = train(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "path"):
            sums = look(batch.column("edged"), batch.column("path")).sums(weights, batch.num_rows) + weights[-1]
            yield pa.record_batch([*batch.columns[:4], pa.array(_likeness(sums))], [*batch.schema.names[:4], "score"])

    urls = urls.select("page_id", "host", "path", fitting.alias("fitting"), _edged(F.col("host")).alias("edged"))
    scored = urls.mapInArrow(score, "page_id long, host string, path string, fitting struct<rule: string, verdict: string>, score double")
    return scored.select(
        "page_id", "host", "path", "fitting.rule", "score",
        F.coalesce("fitting.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
    )
