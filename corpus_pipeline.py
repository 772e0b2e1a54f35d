"""From raw documents to training input: five stages, each written to the shared folder before the next.

Stages keep the columns of ``documents`` up to the last, which returns the index of the tokens that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm import decontamination, language_id, queries, simhash, source_mixing
from quoteflow.llm.tables import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told."""
    return language_id.confident(docs, language_id.learn_samples(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.find_benchmarks(docs, benchmark, whole=True).filter("size(spans) = 0").select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice."""
    return source_mixing.repeat_documents(docs)


def token_index(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token records and return where each document lies."""
    return queries.tokenized(docs)


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("mixing sources to target weights", mixed_documents),
    ("token-ID / binary output", token_index),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{number}")
    return docs
