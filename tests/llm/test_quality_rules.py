"""Quality counts against plain loops, and the verdict of clear cases."""

import re
from collections import Counter

from quoteflow.llm.quality_rules import Limit, judge_quality

TEXT = "doc_id long, text string, kept string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_of_stored_and_odd_texts(spark, odd_dir):
    stored = [(r["doc_id"], r["text"], "x") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    odd = [None, "", "\n\n \n", "a b c", "a b c a b c", "a a a", "a a a a", "a a a a a", "x\x1cy z é\n\né", "same\nsame\n same\n", "a,b # * |<>\r\nb",
           "w " * 40000, "İ " * 60]
    rows = stored + [(-1 - i, t, None) for i, t in enumerate(odd)]
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
           for r in judge_quality(spark.createDataFrame(rows, TEXT)).collect()}
    assert got == {i: plain(t) for i, t, _ in rows}


def test_verdict_follows_limits(spark):
    prose = "the cat sat on the mat and looked at a bird " + " ".join(f"of word{i}" for i in range(40))
    junk = " ".join(f"of word{i}###" for i in range(60))
    df = spark.createDataFrame([(1, prose, ""), (2, junk, ""), (3, "short", "")], TEXT)
    assert {r["doc_id"] for r in judge_quality(df).filter("kept").collect()} == {1}
    assert {r["doc_id"] for r in judge_quality(df, (Limit("n_words", 100, None),)).filter("kept").collect()} == {2}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], TEXT)).count() == 0
