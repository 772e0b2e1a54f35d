"""Benchmark passages against looking for every window in every text."""

import gc
import random
import re

import numpy as np

from quoteflow.llm import decontamination as dc

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(words), hit, sorted(found)


def check(spark, documents, items):
    docs = spark.createDataFrame([(i, t, "clash", 3) for i, t in enumerate(documents)], "doc_id long, text string, items string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], {w for s in r["spans"] for w in range(s["first"], s["end"])}, r["items"]) for r in dc.find_benchmarks(docs, bench).collect()}
    assert got == {i: plain(t, items) for i, t in enumerate(documents)}


def make(seed=2):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)] + ["Élan", "über", "7"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate((25, 10, 9, 4, 3, 14, 40))]
    items += [(7, None), (8, ""), (9, "--"), (10, items[0][1]), (0, items[0][1]), (11, "a " * 15)]
    documents = [None, "", "!!", "a " * 40, "a-a " * 9]
    for _ in range(60):
        words = rng.choices(vocabulary + ["foreign"], k=rng.choice((5, 60, 300)))
        at, text = rng.randrange(len(words)), split(rng.choice(items)[1])
        cut = rng.randrange(len(text) + 1)
        documents.append(rng.choice((" ", "\n", ", ")).join(words[:at] + text[cut : cut + rng.choice((3, 9, 10, 30))] + words[at:]))
    return documents, items


def test_every_window_tried(spark):
    check(spark, *make())


def test_benchmarks_in_several_blocks(spark, monkeypatch):
    """One block is held at a time: each is gone when the next is built."""
    monkeypatch.setattr(dc, "BLOCK_WORDS", 30)
    held, split_words = [], dc.split_words

    def watch(*args):
        gc.collect()
        held.append(sum(isinstance(o, dc.Phrases) for o in gc.get_objects()))
        return split_words(*args)

    monkeypatch.setattr(dc, "split_words", watch)  # here only: tasks run in other processes
    check(spark, *make(4))
    assert len(held) > 3 and max(held) == 0


def test_empty_tables(spark):
    documents, items = make()
    check(spark, documents[:8], [])
    check(spark, [], items)


def test_index_finds_all_places():
    rng = np.random.default_rng(0)
    sequence = rng.integers(0, 4, 3000)
    phrases = np.array([[0, 1, 2, 3], [1, 1, 1, 1], [0, 0, 0, 2], [3, 2, 1, 3]])
    phrase, position = dc.FMIndex(sequence, 3).find(phrases)
    want = set()
    for p, row in enumerate(phrases.tolist()):
        row = [s for s in row if s]
        want |= {(p, i) for i in range(len(sequence) - len(row) + 1) if sequence[i : i + len(row)].tolist() == row}
    assert set(zip(phrase.tolist(), position.tolist())) == want and len(phrase) == len(want)
