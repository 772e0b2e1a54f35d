"""The corpus operators over stored tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import session
from quoteflow.llm import decontamination, language_id, lexical_search, ngram_model, quality_classifier, quality_rules, simhash, source_mixing, suffix_dedup, token_records, url_rules

#: Sites and sections taken or left out, by host and start of the path.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingle fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and checksum of each."""
    return tokenized(_table(spark, tables_dir, "documents"))


def tokenized(documents: DataFrame) -> DataFrame:
    """Write ``documents`` as token records under the shared folder; place, length and checksum of each as read back."""
    path = session.job_dir(documents.sparkSession, "llm/token_records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = token_records.write_records(documents, path, tokenizer, END_ID)
    read = token_records.read_records(index, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that are labelled."""
    documents = _table(spark, tables_dir, "documents")
    samples = language_id.learn_samples(documents.filter(_fold(3) != 1))
    return language_id.identify(documents, samples).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules allow or block, by the address alone."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that small sources weigh more, none repeated over twice."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return source_mixing.mix_sources(documents).select("doc_id", "source", "mix.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    found = decontamination.find_benchmarks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["first"]).cast("long")
    names = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, learnt from two thirds of those that are rated, and whether to keep it."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    # toxic, poor, good
    grades = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
    model = quality_classifier.learn(documents, grades.filter(_fold(3) != 1))
    return quality_classifier.grade(documents, model).withColumn("held_out", _fold(3) == 1)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a word model learnt from four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    model = ngram_model.learn(documents.filter(_fold(5) != 1), session.job_dir(spark, "llm/ngram_model"))
    return ngram_model.score(documents, model).withColumn("held_out", _fold(5) == 1)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats strings of 100 bytes from before, and a checksum of the rest."""
    cut = suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit the words of each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
