"""The corpus pipeline on odd rows: columns stay, decisions take effect, nothing crashes."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_in_turn(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("*")
    extra = spark.createDataFrame([(None, "a text without an id, the end", None, None, None)] * 2 + [(5, None, None, "s", 0)], docs.schema)
    docs, counts = docs.union(extra), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == before.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] < counts[3]
    index = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert index.count() == counts[3]


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.count() == 0


def test_any_columns_pass(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150).withColumns({"mix": F.lit("m"), "row": F.lit(1), "`meta.url`": F.lit("u")})
    docs = docs.withColumnRenamed("`meta.url`", "meta.url")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns
    assert docs.select("mix", "row", "`meta.url`").distinct().collect() == [("m", 1, "u")]
