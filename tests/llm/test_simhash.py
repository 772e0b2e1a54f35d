"""Near-duplicate groups against a plain statement of the rules."""

import random
import re

import numpy as np
import pytest
import xxhash

from quoteflow.llm import simhash
from quoteflow.llm.components import connected_components


def plain_fingerprint(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable from each id over pairs within the radius."""
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    prints = {r[0]: plain_fingerprint(r[1], 4) for r in rows}
    assert {i: g[0] for i, g in got.items()} == prints
    assert {i: g[1] for i, g in got.items()} == plain_groups(prints, 4)


def test_odd_texts_copies_and_near_copies(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n\t", "One", "one two", "A b c D", "a B c d", "x\x1cy é ß Ä ä", "long " * 5000]
    for _ in range(12):
        base = rng.choices(words, k=200)
        texts += [" ".join(base)] * 2
        for _ in range(6):
            near = list(base)
            near[rng.randrange(200)] = "changed"
            texts.append(" ".join(near))
    check(spark, [(i * 3 - 20, t, "clashing name") for i, t in enumerate(texts)])


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(df).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_agree_with_counting_bits(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**64, 9, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in rng.integers(0, 6, 150)], np.uint64)
    prints = np.unique(rng.choice(centres, 150) ^ flips)
    rows, marks = simhash.near(prints, radius)
    want = np.bitwise_count(prints[:, None] ^ prints) <= radius
    np.fill_diagonal(want, False)
    got = np.zeros_like(want)
    got[rows] = np.unpackbits(marks.view(np.uint8), axis=1, bitorder="little")[:, : len(prints)]
    assert (got == want).all()


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    """All fingerprints lie around one centre, so every one of their groups is cut into parts."""
    monkeypatch.setattr(simhash, "PART", 40)
    rng = random.Random(5)
    prints = {}
    for i in range(400):
        value = 0x0123456789ABCDEF
        for bit in rng.sample(range(64), rng.choice((1, 3, 5, 6))):
            value ^= 1 << bit
        prints.setdefault(value, i)
    rows = [(i, v) for v, i in prints.items()]
    df = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in rows], "node long, print long")
    groups = {i: i for i, _ in rows} | {r["node"]: r["component"] for r in connected_components(simhash.link(df, 4)).collect()}
    assert groups == plain_groups({i: v for v, i in prints.items()}, 4)


def test_components_of_chains_loops_and_repeats(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 200), (100, 100), (7, 7), (300, 200), (500, 500)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 200: 100, 300: 100}


def test_components_with_a_hub_among_many_pairs(spark):
    star = [(1_000_000, i) for i in range(1, 1500)]
    pairs = [(i, i + 1) for i in range(10_000, 14_000, 2)]
    chain = [(i, i + 1) for i in range(20_000, 20_100)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(star + pairs + chain, "a long, b long")).collect()}
    want = {i: 1 for i in (*range(1, 1500), 1_000_000)} | {i: i - i % 2 for i in range(10_000, 14_000)} | {i: 20_000 for i in range(20_000, 20_101)}
    assert got == want
