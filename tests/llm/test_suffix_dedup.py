"""Removed bytes against remembering every string of 100 bytes."""

import random

import pytest

from quoteflow.llm import suffix_dedup


def plain(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered[i : i + 100] = b"\x01" * 100
            seen.add(data[i : i + 100])
        kept[doc_id] = (len(data), bytes(b for b, gone in zip(data, covered) if not gone))
    return kept


def check(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, removed string").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in suffix_dedup.remove_repeats(df).collect()}
    assert got == plain(rows)


@pytest.mark.parametrize("together,common", [(1 << 20, 1 << 16), (300, 1 << 16), (300, 12), (1 << 20, 1)])
def test_odd_texts_and_passages(spark, monkeypatch, together, common):
    monkeypatch.setattr(suffix_dedup, "TOGETHER", together)
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    rng = random.Random(1)
    letters = "abcdefgh é\n"
    make = lambda n: "".join(rng.choices(letters, k=n))
    passages = [make(n) for n in (99, 100, 101, 130, 400, 1500)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 700, "ab" * 300, "abc" * 67, make(5000)]
    for _ in range(60):
        text = make(rng.choice((0, 40, 500)))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            text += p[rng.randrange(20) :] + make(rng.choice((0, 1, 60)))
        texts.append(text)
    check(spark, [(i * 5 % 1009 - 50, t) for i, t in enumerate(texts)])


def test_stored_documents(spark, smoke_dir):
    check(spark, [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{smoke_dir}/documents.parquet").collect()])


def test_empty_table_and_missing_ids(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "x" * 300), (None, "x" * 300)], "doc_id long, text string")
    assert [r["n_bytes"] - len(r["kept"]) for r in suffix_dedup.remove_repeats(df).collect()] == [0, 0]


def test_strings_around_a_common_line_are_spread(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COMMON", 50)
    monkeypatch.setattr(suffix_dedup, "SHARD_WORDS", 100)
    write, files = suffix_dedup.write_shards, []
    monkeypatch.setattr(suffix_dedup, "write_shards", lambda *args: files.append(write(*args)) or files[-1])
    rng = random.Random(2)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line = make(60)
    check(spark, [(i, make(80) + line + make(80)) for i in range(200)])
    assert len(files[-1]) > 8


@pytest.mark.parametrize("common", [1 << 16, 1])
def test_rows_that_share_an_id(spark, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    text = "".join(random.Random(3).choices("abcdefgh", k=150))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "x" + text)], "doc_id long, text string").repartition(4)
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in suffix_dedup.remove_repeats(df).collect()) == [(1, b""), (1, b""), (2, b""), (3, b"x")]
