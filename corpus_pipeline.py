"""Prepares a corpus of documents for training, in stages.

Each stage gets the documents that the one before it kept and returns
documents. Between stages they are written as Parquet, so that a failed stage
starts from a finished table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.llm import decontamination, fuzzy_lines, mixing, quality, simhash
from chipreg.llm.shared import saved, shared_folder, small_side


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without near-repeats of earlier lines; those that lose all their text go."""
    given = docs.withColumnsRenamed({"removed_lines": "_removed_lines"})
    left = fuzzy_lines.without_repeated_lines(given).where("removed_lines = 0 or text rlike '[^ \\t-\\r]'").drop("removed_lines")
    return left.withColumnsRenamed({"_removed_lines": "removed_lines"}).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle=3, bits=2)
    copies = saved(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents, with the number of copies of each and the sizes behind it.

    These columns take the place of any that the documents have under the same names."""
    mixed = mixing.mixed_sources(docs).where("copies > 0")
    return docs.drop(*(c for c in mixed.columns if c != "doc_id")).join(mixed, "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
