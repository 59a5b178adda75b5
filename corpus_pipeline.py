"""From raw documents to packed training sequences, in stages that are written one by one.

    spark-submit corpus_pipeline.py TABLES_FOLDER

Each stage takes ``(spark, docs, base_dir)`` and returns what the next one reads. All but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import cascade, jobs, repeats, simhash
from starweave.session import build_session, store


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return cascade.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that also occur elsewhere; ``n_chars`` follows."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return jobs.without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", distinct_documents),
    ("repeated passages", unrepeated_text),
    ("benchmark passages", unseen_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).show()
