"""The text operators over the tables of a folder, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.llm import decontamination, embeddings, fuzzy_lines, mixing, quality, repeats, search, simhash, site_style, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return site_style.page_texts(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mixed_sources(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of each document without passages of 20 words or more that stand earlier."""
    cut = repeats.without_repeats(_table(spark, tables_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that nearly equal an earlier line."""
    return fuzzy_lines.without_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, bits=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of close vectors and near-duplicate group of each embedding."""
    return embeddings.linked_vectors(_table(spark, tables_dir, "embeddings"), least=0.95)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all pages as read back from the archives written for them."""
    return warc.archived_pages(_table(spark, tables_dir, "pages"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=50)
