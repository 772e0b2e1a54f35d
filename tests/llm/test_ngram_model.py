"""The word model: counts and base scores against plain loops, the trie's parts, and better held-out likelihood."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from quoteflow import session
from quoteflow.llm import ngram_model as nm
from quoteflow.llm import queries


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_stored_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = {r["doc_id"]: tokens(r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    counts = Counter(t for i, ts in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    better = worse = 0
    for r in queries.document_likelihoods(spark, folder).collect():
        ts = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ts), sum(t in counts for t in ts), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in ts))
        if r["held_out"] and len(ts) > 50:
            better, worse = better + (r["score"] > r["base_score"]), worse + (r["score"] <= r["base_score"])
    assert better > 3 * worse


def test_probabilities_of_all_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(nm, "SHARD_WORDS", 4)
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(words[(i * k) % 12] for i in range(1, 60)) for k in range(1, 12)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    model = nm.learn(df, session.job_dir(spark, "test"))
    assert model.bits > 0
    import pyarrow as pa

    hashes = nm.hash_words(pa.array([*(w.encode() for w in words), nm.END]))
    ids, counts = nm.look_up(model, hashes)
    single = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    for i in ids:
        share, rest = nm.successors_of(model, np.full(13, i), nm.short(hashes))
        assert (share + rest * single).sum() + rest[0] * 0.5 / (model.tokens + 0.5 * (model.distinct + 1)) == pytest.approx(1)
    assert nm.score(df.limit(0), model).count() == 0


@pytest.mark.parametrize("room", [1 << 22, 7])
def test_every_pair_is_kept(spark, monkeypatch, room):
    monkeypatch.setattr(nm, "SHARD_PAIRS", room)
    texts = ["a b a c", "a d", *(f"a x{i}" for i in range(40)), "a b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    model = nm.learn(df, session.job_dir(spark, "test"))
    assert len(model.pairs) > 5 or room > 7
    import pyarrow as pa

    pairs = Counter(p for t in texts for p in zip(["\n", *tokens(t)], tokens(t)))
    counts = Counter(w for t in texts for w in tokens(t))
    numbers = lambda words: nm.look_up(model, nm.hash_words(pa.array([w.encode() for w in words])))[0]
    before, after = zip(*pairs, ("b", "d"), ("x1", "a"))
    share, rest = nm.successors_of(model, numbers(before), nm.short(nm.hash_words(pa.array([w.encode() for w in after]))))
    # shares are rounded down by less than one step
    exact = np.array([(pairs[p] - nm.DISCOUNT) / counts[p[0]] if p in pairs else 0 for p in zip(before, after)])
    assert (share <= exact * 1.000001).all() and (share >= exact * 10**-nm.STEP * 0.999999).all()
    for word in counts:
        own = np.array(before) == word
        assert rest[own] == pytest.approx(1 - share[own].sum())


def test_shards_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(nm, "SHARD_PAIRS", 100)
    df = spark.createDataFrame([(i, f"the x{i}") for i in range(1000)], "doc_id long, text string")
    model = nm.learn(df, session.job_dir(spark, "test"))
    sizes = [len(nm.shard_arrays(model.path, name)["next"]) for name in model.pairs.values()]
    # 1000 successors of "the", an end after each of 1000 words, and "the" after an end
    assert model.bits == 0 and sum(sizes) == 2001 and max(sizes) < 200


@pytest.mark.parametrize("top,n", [(1, 1), (10, 300), (10**6, 1000), (2**40, 50)])
def test_elias_fano(top, n):
    values = np.sort(np.random.default_rng(n).integers(0, top, n))
    assert (nm.EliasFano(nm.EliasFano.pack(values))[np.arange(n)] == values).all()


def test_no_training_texts(spark):
    model = nm.learn(spark.createDataFrame([], "text string"), session.job_dir(spark, "test"))
    row = nm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)


def test_estimated_discounts():
    share = 1000 / (1000 + 2 * 300)
    want = [1 - 2 * share * 300 / 1000, 2 - 3 * share * 150 / 300, 3 - 4 * share * 90 / 150]
    assert nm.estimate_discounts(np.array([1000, 300, 150, 90])) == pytest.approx(want)
    for rare in ([0, 0, 0, 0], [5, 0, 1, 0], [10, 1, 40, 1]):
        assert nm.estimate_discounts(np.array(rare)).tolist() == [nm.DISCOUNT] * 3
