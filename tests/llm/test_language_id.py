"""Language identification on held-out documents and on odd texts."""

import random

from quoteflow.llm import language_id, queries


def test_held_out_accuracy(spark, small_dir):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, small_dir).collect() if r["held_out"]]
    assert len(held) > 200
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)


def test_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    samples = language_id.learn_samples(labelled)
    assert set(samples) == {"de", "en"}
    rows = [(1, None), (2, ""), (3, "12 + 4!"), (4, "the cat and the dog"), (5, "der Hund und die Katze " * 9000), (5, "und die Katze")]
    df = spark.createDataFrame([(*r, 0.0, "??") for r in rows], "doc_id long, text string, score double, lang string")
    got = sorted((r["doc_id"], r["lang_pred"]) for r in language_id.identify(df, samples).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert {r["lang_pred"] for r in language_id.identify(df, {}).collect()} == {"und"}


def test_long_texts_are_told_as_clearly_as_short_ones(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    samples = language_id.learn_samples(documents)
    words = " ".join(r["text"] for r in documents.filter("lang = 'de'").orderBy("doc_id").collect()).split()
    rng = random.Random(1)
    df = spark.createDataFrame([(n, " ".join(rng.choices(words, k=n))) for n in (1000, 500_000)], "doc_id long, text string")
    short, long = language_id.identify(df, samples).orderBy("doc_id").collect()
    assert short["lang_pred"] == long["lang_pred"] == "de"
    assert long["score"] > short["score"] / 2


def test_samples_are_not_only_the_line_that_all_texts_open_with(spark):
    line = "all rights reserved by the owners of this site " * 3
    rows = [(i, line + text * 20, lang) for i in range(40) for text, lang in (("the cat and the dog ", "en"), ("der Hund und die Katze ", "de"))]
    samples = language_id.learn_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert samples["de"].count(b"hund") > 40 and samples["en"].count(b"dog") > 40
    assert all(len(s) <= 40 * 101 for s in samples.values())
