"""Fingerprints against exact overlaps of shingles; all texts are made up but those of the stored documents."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import fingerprints as fp


def shingles(text, length=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def overlap(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_groups_of_stored_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    sets = {r["doc_id"]: shingles(r["text"]) for r in documents.collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    holders = {}
    for i in ids:
        for s in sets[i] or {None}:
            holders.setdefault(s, []).append(i)
    for a, b in {(a, b) for held in holders.values() for a in held for b in held if a < b}:
        if overlap(sets[a], sets[b]) >= 0.8:
            high, low = max(find(a), find(b)), min(find(a), find(b))
            root[high] = low
    got = {r["doc_id"]: r["component_id"] for r in fp.near_duplicates(documents).collect()}
    assert got == {i: find(i) for i in ids}
    assert len(set(got.values())) < len(got)


def test_likeness_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in draw.integers(0, 5000, 400)]
    half = " ".join(words[:200] + [f"v{i}" for i in range(200)])
    rows = [(1, " ".join(words), half), (2, " ".join(words).upper(), ""), (3, None, ""), (4, " \n", "a"), (5, "a b", "A  b"), (6, "a c", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string").withColumn("node", F.lit(7))
    got = {r["doc_id"]: r for r in fp.fingerprints(df, "edited").collect()}
    want = {1: overlap(shingles(rows[0][1]), shingles(half)), 2: 0, 3: 1, 4: 0, 5: 1, 6: 0}
    assert {i: r["near_edited"] for i, r in got.items()} == pytest.approx(want, abs=0.12)
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and len(got[1]["fingerprint"]) == 240 and got[1]["node"] == 7
    assert fp.fingerprints(df.limit(0), "edited").count() == fp.near_duplicates(df.limit(0)).count() == 0
    pairs = fp.likeness(spark.createDataFrame([(got[1]["fingerprint"], got[i]["fingerprint"] if i else None) for i in (2, 5, 0)], "a string, b string"), "a", "b", "near")
    assert [r["near"] for r in pairs.collect()] == [1, pytest.approx(0, abs=0.05), None]
    again = fp.near_duplicates(df.select("doc_id", "text").union(spark.createDataFrame([(5, "a b"), (None, "a c"), (None, "z")], "doc_id long, text string")))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in again.collect()) == [(0, 0), (0, 6), (1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (6, 6)]


def test_links_between_texts_that_lead_no_band(spark):
    """Made-up texts that all agree in every band, so that each must meet each: 2 and 3 are alike, and so are 4 and 5, but not 1."""
    common = [f"w{i}" for i in range(60)]
    tails = {1: "a", 2: "b", 3: "b", 4: "c", 5: "c", 6: "d"}
    rows = [(i, " ".join(common + [f"{t}{k}" for k in range(40)] + [f"own{i}"])) for i, t in tails.items()]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    prints = fp.fingerprints(texts).withColumn("bands", F.array(F.lit(1).cast("long")))
    got = fp.group(prints, texts).join(prints, "same").select("doc_id", "component_id").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6}
