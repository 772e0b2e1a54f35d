"""Temperature mixing: whole corpora kept, limits met, budgets realised."""

from math import log

import pytest

from quoteflow.llm.source_mixing import find_exponent, mix_sources

DOCS = "doc_id long, text string, source string, mix string"


def corpus(spark):
    sizes = {"big": 3000, "mid": 600, "small": 90, None: 30}
    rows = [(s, "word " * (1 + i % 9)) for s, n in sizes.items() for i in range(n)] + [("empty", None), ("empty", "")]
    return spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")


def test_every_document_stays_and_the_limit_holds(spark):
    got = mix_sources(corpus(spark), max_repeats=4.0).collect()
    assert len(got) == 3722 and min(r["mix"]["copies"] for r in got) == 1
    words, used = {}, {}
    for r in got:
        words[r["source"]] = words.get(r["source"], 0) + r["mix"]["n_tokens"]
        used[r["source"]] = used.get(r["source"], 0) + r["mix"]["n_tokens"] * r["mix"]["copies"]
    assert used["big"] == words["big"]
    assert used[None] / words[None] == pytest.approx(4, rel=0.05)
    assert 1.3 < used["mid"] / words["mid"] < 3
    total = sum(used.values())
    for r in got:
        assert used[r["source"]] / total == pytest.approx(r["mix"]["weight"], rel=0.05, abs=1e-9)


def test_exponent_for_an_entropy(spark):
    sizes = [1000, 100, 10]
    df = spark.createDataFrame([(str(s), s) for s in sizes], "source string, tokens long")

    def entropy(e):
        w = [s**e for s in sizes]
        return -sum(x / sum(w) * log(x / sum(w)) for x in w) / log(3)

    found = find_exponent(df, 1e9, 0.8)
    assert entropy(found) >= 0.8 > entropy(found + 1e-4)
    assert find_exponent(df, 10.0) == pytest.approx(0.5, abs=1e-5)
    assert find_exponent(df.limit(1), 10.0) == 1.0


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    rows = [(1, "a b", "s")] * 3 + [(2, None, None)]
    assert mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 4
    clashing = spark.createDataFrame([(1, "a b", "s", 5, 6)], "doc_id long, text string, source string, block long, n_tokens long")
    row = mix_sources(clashing).first()
    assert (row["block"], row["n_tokens"], row["mix"]["copies"]) == (5, 6, 1)
