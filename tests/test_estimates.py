"""Sketch-based estimates against exact values computed here."""

import math
import os

from pyspark.sql import functions as F
from chipreg.operators.registry import link_pets
from chipreg.plans import benchmark
from chipreg.sources.tables import Tables


def _sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, returned, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return returned in values and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_timing_percentile_ranks(spark, data_root):
    runs = Tables(spark, _sf(data_root)).timing_runs.dropDuplicates(["id"]).where(
        F.col("micros").isNotNull()).withColumn("variant", F.upper("variant"))
    groups = {}
    for r in runs.collect():
        groups.setdefault((r.query_code, r.variant), []).append(r.micros)
    for row in benchmark.approx_timing_percentiles(spark, _sf(data_root)).collect():
        values = groups[(row.query_code, row.variant)]
        assert row.runs == len(values)
        assert _rank_ok(values, row.p50_us, 0.5) and _rank_ok(values, row.p95_us, 0.95)

