"""Grading texts by ordinal regression on hashed words.

Each text gets one sum of learnt weights; ordered thresholds on it separate the grades. So all grades share the
weights, and the chance of a grade or better falls from each grade to the next. Texts are described by the words
in them and how those begin (many languages inflect words at their end), by the marks around words and how many there
are, and by how often a word follows itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import split_words, text_blocks

#: Learning uses about this many rated texts, which bounds what the driver holds.
SAMPLE_TEXTS = 8000
#: Features in fewer of them have no weight.
MIN_TEXTS = 10
BUCKETS = 1 << 20
#: Longer words are also described by their first letters, this many: endings and compounds vary.
STEMS = (4, 6, 8)
STEPS, RATE, DECAY = 300, 0.1, 1e-3


class Grader(NamedTuple):
    """Weights by feature, and the threshold below each grade but the lowest, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray


def _hashed(words: pa.Array, salt: int) -> np.ndarray:
    from xxhash import xxh32_intdigest

    return np.fromiter((xxh32_intdigest(w.as_buffer(), salt) % BUCKETS for w in words), np.int64, len(words))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, features) of some texts, each pair once."""
    starts, codes, words = split_words(texts)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    plain = words.view(pa.large_string())
    cores = pc.replace_substring_regex(plain, r"[^\p{L}\p{N}]+", "").dictionary_encode()
    sizes_of_words = pc.utf8_length(cores.dictionary)
    stems = [pc.if_else(pc.greater(sizes_of_words, n), pc.utf8_slice_codeunits(cores.dictionary, 0, n), "").dictionary_encode() for n in STEMS]
    marks = pc.replace_substring_regex(plain, r"[\p{L}\p{N}]+", "w").dictionary_encode()
    extra = np.asarray(pc.subtract(pc.utf8_length(marks.dictionary), 1))[np.asarray(marks.indices)]
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    sizes = np.maximum(1, np.diff(starts))
    repeated = np.searchsorted((0.02, 0.1, 0.3), np.bincount(rows, again, len(texts)) / sizes)
    marked = 4 + np.searchsorted((0.2, 0.3, 0.5, 1, 2), np.bincount(rows, extra[codes], len(texts)) / sizes)
    kinds = [_hashed(x.dictionary.cast(pa.large_binary()), salt)[np.asarray(x.indices)] for salt, x in enumerate((cores, marks, *stems))]
    of_words = [*kinds[:2], *(k[np.asarray(cores.indices)] for k in kinds[2:])]
    once = np.unique(rows * len(words) + codes)
    rows, codes = once // len(words), once % len(words)
    pairs = np.unique(np.concatenate([rows * BUCKETS + k[codes] for k in of_words] + [np.arange(len(texts)) * BUCKETS + k for k in (repeated, marked)]))
    return pairs // BUCKETS, pairs % BUCKETS


def learn(documents: DataFrame, grades: DataFrame, texts: int = SAMPLE_TEXTS) -> Grader:
    """Fit a grader to ``grades`` (``doc_id``, ``grade`` from 0 up) on a hashed sample of about ``texts`` rated documents.

    Rows without a grade or text are not used. With no such row every text later gets grade 0.
    """
    rated = grades.filter("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    rate = min(1.0, texts / max(1, rated.count()))
    sample = rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(rate * (1 << 30))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows, found = features(block.column("text"))
            parts = np.split(found.astype("<i4"), np.searchsorted(rows, np.arange(1, block.num_rows)))
            yield pa.RecordBatch.from_arrays([block.column("grade"), pa.array([p.tobytes() for p in parts], pa.binary())], ["grade", "found"])

    chosen = documents.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(sample), "doc_id").select("grade", "text")
    return fit([(r["grade"], np.frombuffer(r["found"], "<i4")) for r in chosen.mapInArrow(describe, "grade int, found binary").collect()])


def fit(rated: list[tuple[int, np.ndarray]]) -> Grader:
    """Maximum likelihood by gradient steps, with a penalty on large weights."""
    weights = np.zeros(BUCKETS, np.float32)
    grades = np.array([g for g, _ in rated], np.int64)
    if not len(grades) or not grades.max():
        return Grader(weights, np.empty(0))
    found = np.concatenate([f for _, f in rated])
    common = np.bincount(found, minlength=BUCKETS) >= MIN_TEXTS
    rows = np.repeat(np.arange(len(rated)), [len(f) for _, f in rated])[common[found]]
    names, columns = np.unique(found[common[found]], return_inverse=True)
    top = int(grades.max())
    # the first threshold, then the logarithms of the gaps that follow
    values = np.concatenate((np.zeros(len(names)), [-1.0], np.zeros(top - 1)))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        w, first, gaps = values[: len(names)], values[len(names)], np.exp(values[len(names) + 1 :])
        limits = first + np.concatenate(([0], np.cumsum(gaps)))
        score = np.bincount(rows, w[columns], len(rated))
        chance = np.hstack((np.ones((len(rated), 1)), 1 / (1 + np.exp(-np.clip(score[:, None] - limits, -30, 30))), np.zeros((len(rated), 1))))
        own = np.take_along_axis(chance, grades[:, None], 1) - np.take_along_axis(chance, grades[:, None] + 1, 1)
        slope = chance * (1 - chance)
        # of the log-likelihood, by each limit
        by_limit = np.where(np.arange(1, top + 1) == grades[:, None], -slope[:, 1:-1], 0) + np.where(np.arange(1, top + 1) == grades[:, None] + 1, slope[:, 1:-1], 0)
        by_limit /= np.maximum(own, 1e-9) * len(rated)
        down = by_limit.sum(0)
        gradient = np.concatenate((
            np.bincount(columns, -by_limit.sum(1)[rows], len(names)) - DECAY * w,
            [down.sum()],
            down[::-1].cumsum()[::-1][1:] * gaps,
        ))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values += RATE * (1 - step / STEPS) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[names] = values[: len(names)]
    return Grader(weights, values[len(names)] + np.concatenate(([0], np.cumsum(np.exp(values[len(names) + 1 :])))))


def grade(documents: DataFrame, model: Grader, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``reaches`` (chance of each grade from 1 up) and ``kept`` of every row.

    A text is kept if its chance of the highest grade is ``least`` or more. A null text is graded like an empty one.
    Repeated rows are graded alike.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, limits = sent.value
        for block in text_blocks(batches):
            rows, found = features(block.column("text"))
            score = np.bincount(rows, weights[found], block.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(score[:, None] - limits, -30, 30)))
            kept = chance[:, -1] >= least if len(limits) else np.zeros(block.num_rows, bool)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(chance.sum(1)), pa.array(chance.tolist(), pa.list_(pa.float64())), pa.array(kept)],
                ["doc_id", "expected_grade", "reaches", "kept"],
            )

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, expected_grade double, reaches array<double>, kept boolean")
