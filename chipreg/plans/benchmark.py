"""Benchmark timing summaries.

Raw timings arrive as one row per run (``run`` 1-3) of a query (Q1-Q3) in an
index variant (BASE, FORCE, IGNORE) within a pass. Copies (same id) count
once; the variant compares ignoring case and is reported in upper case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chipreg.operators.registry import distinct_rows
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import append_batch, output_root, run_key


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = distinct_rows(Tables(spark, base_dir).timing_runs, "id")
    return runs.withColumn("variant", F.upper("variant"))


def summarize_runs(runs: DataFrame) -> DataFrame:
    """One row per pass, query and variant: the three runs (smallest if a
    run number repeats), the count of timed runs, the exact median (mean of
    the middle two when even), the median in ms rounded half up to 2
    decimals, and the latest measurement time."""
    def run_n(n: int):
        return F.min(F.when(F.col("run") == n, F.col("micros"))).alias(f"run{n}_us")

    summary = runs.groupBy("pasada_id", "query_code", "variant").agg(
        run_n(1), run_n(2), run_n(3),
        F.count("micros").alias("n_runs"),
        F.median("micros").alias("median_us"),
        F.max("medido_en").alias("measured_at"),
    )
    exact_ms = F.col("median_us").cast("decimal(22,1)") / F.lit(1000)
    return summary.select(
        "pasada_id", "query_code", "variant", "run1_us", "run2_us", "run3_us", "n_runs",
        F.col("median_us").cast("double").alias("median_us"),
        F.round(exact_ms, 2).cast("decimal(20,2)").alias("median_ms"),
        "measured_at",
    )


def benchmark_results_path(spark: SparkSession, base_dir: str) -> str:
    return f"{output_root(spark)}/chipreg/registry/{run_key(base_dir)}/bench_results"


def benchmark_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarises every pass and appends the rows to the benchmark results
    table (a rerun replaces its own rows)."""
    summary = summarize_runs(_runs(spark, base_dir))
    path = benchmark_results_path(spark, base_dir)
    batch = run_key("benchmark_run_summary", base_dir)
    append_batch(summary, path, batch)
    table = spark.read.schema(StructType([*summary.schema, StructField("lote", StringType())])).parquet(path)
    return table.where(F.col("lote") == batch).drop("lote")


BENCHMARK_RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT id, pasada_id, query_code, upper(variant) AS variant, run, micros,
                  medido_en FROM timing_runs)
SELECT pasada_id, query_code, variant,
       min(micros) FILTER (WHERE run = 1) AS run1_us,
       min(micros) FILTER (WHERE run = 2) AS run2_us,
       min(micros) FILTER (WHERE run = 3) AS run3_us,
       count(micros) AS n_runs,
       CAST(median(micros) AS DOUBLE) AS median_us,
       CAST(round(CAST(median(micros) AS DECIMAL(22, 1)) / 1000, 2) AS DECIMAL(20, 2)) AS median_ms,
       max(medido_en) AS measured_at
FROM r GROUP BY ALL
"""


def benchmark_variant_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per query and variant: passes, the median of the passes' medians, and
    its ratio to the BASE variant of the same query (null without BASE)."""
    per_pass = summarize_runs(_runs(spark, base_dir)).where(F.col("median_us").isNotNull())
    per_variant = per_pass.groupBy("query_code", "variant").agg(
        F.count(F.lit(1)).alias("pasadas"), F.median("median_us").alias("mediana_us"))
    base = per_variant.where(F.col("variant") == "BASE").select(
        "query_code", F.col("mediana_us").alias("_base"))
    return per_variant.join(base, "query_code", "left").select(
        "query_code", "variant", "pasadas", F.col("mediana_us").cast("double").alias("mediana_us"),
        (F.col("mediana_us") / F.col("_base")).cast("double").alias("vs_base"),
    )


BENCHMARK_VARIANT_COMPARISON_SQL = f"""
WITH s AS ({BENCHMARK_RUN_SUMMARY_SQL}),
v AS (
  SELECT query_code, variant, count(*) AS pasadas, CAST(median(median_us) AS DOUBLE) AS mediana_us
  FROM s WHERE median_us IS NOT NULL GROUP BY ALL
)
SELECT v.query_code, v.variant, v.pasadas, v.mediana_us, v.mediana_us / b.mediana_us AS vs_base
FROM v LEFT JOIN v b ON b.query_code = v.query_code AND b.variant = 'BASE'
"""


def approx_timing_percentiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Per query and variant over all passes: timed runs (exact) and the
    median and 95th percentile of run time, each an observed value whose rank
    is within ``1/accuracy`` of the exact rank (mergeable quantile sketch)."""
    runs = _runs(spark, base_dir).where(F.col("micros").isNotNull())
    q = F.percentile_approx("micros", [0.5, 0.95], accuracy)
    return runs.groupBy("query_code", "variant").agg(
        F.count(F.lit(1)).alias("runs"), q.alias("_q")
    ).select("query_code", "variant", "runs", F.col("_q")[0].cast("long").alias("p50_us"),
             F.col("_q")[1].cast("long").alias("p95_us"))
