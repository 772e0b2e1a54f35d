"""Ranked search against plain loops over all documents."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from quoteflow import session
from quoteflow.llm import lexical_search as ls
from quoteflow.llm import queries

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_loops(documents, items, most):
    held = [(i, Counter(words(text))) for i, text in documents]
    sizes = [c.total() for _, c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for _, c in held for w in c)
    found = []
    for item, text in items:
        weights = {w: floor(1000 * log((2 * n + 2) / (2 * df[w] + 1))) for w in set(words(text))}
        scores = []
        for (i, counts), size in zip(held, sizes):
            m = 50 + 50 * size * n // max(total, 1)
            scores.append((-sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t, w in weights.items() if t in counts), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return Counter(found)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_stored_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    read = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    documents = [d for d in read("documents", "doc_id") if d[0] is not None]
    got = queries.ranked_documents(spark, folder)
    assert Counter(tuple(r) for r in got.collect()) == by_loops(documents, read("benchmark", "item_id"), 50)


def test_small_shards_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(ls, "QUERY_WORDS", 3)
    draw = np.random.default_rng(5)
    some = [" ".join(f"W{int(w)}" for w in draw.zipf(1.3, n) % 500) for n in draw.integers(0, 300, 200)]
    texts = [*some, some[3], some[3], None, "", "...", "é w1", "w1 " * 200_000]
    documents = [*enumerate(texts), (0, texts[0]), (None, "w1")]
    items = [(1, "w1 w2 w3 w3 nothing"), (1, "w7"), (2, None), (3, "?"), (None, "É é"), (4, " ".join(f"w{i}" for i in range(200)))]
    df = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, rank int").repartition(2)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    index = ls.build_index(df, session.job_dir(spark, "test"), shard_bytes=20_000)
    assert index.shards.count() > 5
    assert Counter(tuple(r) for r in ls.search(index, asked, 7).collect()) == by_loops(documents[:-1], items, 7)
    assert ls.rank_documents(df.limit(0), asked).count() == ls.search(index, asked.limit(0)).count() == 0


def test_packed_numbers():
    draw = np.random.default_rng(2)
    blocks = np.concatenate(([0], np.cumsum(draw.integers(1, 65, 100))))
    values = np.repeat(2 ** draw.integers(0, 50, 100), np.diff(blocks)) * draw.random(blocks[-1])
    packed = ls.Packed("x", ls.Packed.pack("x", values.astype(np.int64), blocks))
    block = np.repeat(np.arange(100), np.diff(blocks))
    assert (packed.unpack(block, np.arange(blocks[-1]) - blocks[block]) == values.astype(np.int64)).all()


def test_words_are_counted_like_they_are_split():
    texts = ["", None, "a", " a", "a ", "a b", "é,É x1", "...", "b"]
    assert ls.count_words(pa.array(texts)).tolist() == [len(words(t)) for t in texts]
