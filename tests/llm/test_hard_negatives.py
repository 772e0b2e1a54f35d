"""Hard negatives against plain loops over all rows; all vectors are made up."""

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import hard_negatives as hn


def by_loops(rows, positives=5, negatives=10):
    """The same from whole-number vectors by id, label and vector."""
    found = set()
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in rows.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(i, -s) for s, i, own in ranked if own != label and 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:negatives], 1)}
    return found


@pytest.mark.parametrize("width,spread", [(64, 0.3), (70, 5.0), (3, 0.1)])
def test_same_as_loops(spark, width, spread):
    draw = np.random.default_rng(width)
    labels = draw.integers(0, 4, 400)
    vectors = draw.standard_normal((4, width))[labels] * spread + draw.standard_normal((400, width))
    vectors[50:60] = vectors[40]  # ties
    table = [(i, int(label), [float(x) for x in v]) for i, (label, v) in enumerate(zip(labels, vectors))]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>").repartition(3)
    got = hn.mine_negatives(df, F.col("vec_id") % 10 == 0, rows_at_once=90, anchors_at_once=7).collect()
    want = by_loops({i: (label, [floor(256 * x) for x in v]) for i, label, v in table})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, 1, [1.0, 0.5], "x"), (0, 1, [1.0, 0.5], "x"), (1, 1, [1.0], "x"), (2, 2, [0.6, 0.0], None), (3, None, [0.6, 0.1], "x"), (4, 2, None, "x"),
        (5, 2, [nan, 1.0], "x"), (6, 2, [inf, 1.0], "x"), (7, 2, [None, 1.0], "x"), (None, 2, [0.6, 0.1], "x"), (8, 2, [], "x"), (9, 3, [1e30, 0.0], "x"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, rank string")
    got = hn.mine_negatives(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 39168)]
    assert hn.mine_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_intervals_hold_every_score():
    vectors = np.random.default_rng(1).integers(-300, 300, (500, 128)).astype(np.int32)
    codes = hn.encode(vectors)
    block = hn.Block(np.arange(500), np.zeros(500), vectors, codes["codes"].reshape(500, -1), codes["aligned"], codes["residual"])
    for anchor in vectors[:20]:
        middle, off = hn.intervals(block, slice(0, 500), anchor)
        assert (np.abs(hn.scores(vectors, anchor) - middle) <= off).all()
