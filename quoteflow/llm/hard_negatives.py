"""Hard negatives: rows of other labels that come close to an anchor's positives, but not too close.

Vectors are compared by one-bit codes. A code holds the signs of a vector's rotated components; with it are stored how
far the vector lies along its code (the alignment) and how much of it lies elsewhere (the residual). Popcounts of a
code with the bit planes of a rotated anchor estimate the inner product, and by the Cauchy-Schwarz inequality the
residuals bound the error. Only rows whose interval can reach the result are scored exactly, in whole numbers.

Anchors and rows are both cut into blocks of bounded size in shared files. A task compares some pairs of blocks and
returns the best rows of each; Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import session
from quoteflow.llm.tables import map_arrays, save_arrays, stored

SCALE = 256
#: Scaled components are whole numbers of at most this size; larger ones count as this.
LARGEST = 1 << 27
ROWS, ANCHORS = 1 << 16, 64
PLANES = 8
SEED = 42
TASKS = 10_000


def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, width)))[0]


def encode(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Codes of whole-number vectors, with their alignment and residual; the width is a multiple of 64."""
    turned = vectors.astype(np.float64) @ rotation(vectors.shape[1])
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    residual = np.sqrt(np.maximum((turned**2).sum(axis=1) - aligned**2, 0))
    return {"codes": np.packbits(turned > 0, axis=1).ravel().view(np.uint64), "aligned": aligned, "residual": residual}


class Block(NamedTuple):
    """Rows in the order of their labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    aligned: np.ndarray
    residual: np.ndarray

    @staticmethod
    def read(path: str, name: str) -> Block:
        parts = map_arrays(path, name)
        n = len(parts["ids"])
        return Block(parts["ids"], parts["labels"], parts["vectors"].reshape(n, -1), parts["codes"].reshape(n, -1), parts["aligned"], parts["residual"])


def intervals(block: Block, rows: slice, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of some rows with an anchor, and by how much each may be off."""
    width, codes = len(anchor), block.codes[rows]
    turned = anchor.astype(np.float64) @ rotation_of(width)
    low, step = turned.min(), max(float(np.ptp(turned)) / (2**PLANES - 1), 1e-9)
    levels = np.rint((turned - low) / step).astype(np.int64)
    planes = np.packbits(levels[:, None] >> np.arange(PLANES) & 1 == 1, axis=0).T.copy().view(np.uint64)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    marked = sum(np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << p for p, plane in enumerate(planes))
    rounded = low + step * levels
    along = (2 * (low * ones + step * marked) - rounded.sum()) / np.sqrt(width)
    off = np.abs(turned - rounded).sum() / np.sqrt(width)
    aside = np.sqrt(np.maximum((turned**2).sum() - np.maximum(np.abs(along) - off, 0) ** 2, 0))
    aligned, residual = block.aligned[rows], block.residual[rows]
    # the last part is for the rounding of the sums above
    return aligned * along, aligned * off + residual * aside + 1e-9 * (aligned + residual) * (1 + np.abs(turned).sum()) + 1e-6


_rotations: dict[int, np.ndarray] = {}


def rotation_of(width: int) -> np.ndarray:
    if width not in _rotations:
        _rotations[width] = rotation(width)
    return _rotations[width]


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that can hold them."""
    most = float(np.abs(anchor).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * len(anchor)
    kind = np.float64 if most < 2**53 else np.int64
    return (vectors.astype(kind) @ anchor.astype(kind)).astype(np.int64)


def best(block: Block, parts: Sequence[slice], anchor: np.ndarray, n: int, windows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (lowest, highest): the ``n`` best rows of ``parts`` in it, as (ids, scores)."""
    rows = np.concatenate([np.arange(p.start, p.stop) for p in parts])
    found = [intervals(block, p, anchor) for p in parts]
    middle, off = (np.concatenate(x) for x in zip(*found))
    low, high = windows.T
    reachable = (middle + off >= low.min()) & (middle - off <= high.max())
    rows, middle, off = rows[reachable], middle[reachable], off[reachable]
    # the exact scores of a few likely rows tell what the others must reach
    least = []
    for a, b in windows:
        likely = np.where(middle <= b, middle, -np.inf)
        some = np.argpartition(-likely, 4 * n)[: 4 * n] if len(rows) > 4 * n else np.arange(len(rows))
        exact = scores(block.vectors[rows[some]], anchor)
        exact = np.sort(exact[(exact >= a) & (exact <= b)])
        least.append(exact[-n] if len(exact) >= n else a)
    rows = rows[middle + off >= min(least)]
    ids, exact = block.ids[rows], scores(block.vectors[rows], anchor)
    result = []
    for a, b in windows:
        inside = np.flatnonzero((exact >= a) & (exact <= b))
        first = inside[np.lexsort((ids[inside], -exact[inside]))[:n]]
        result.append((ids[first], exact[first]))
    return result


def write_blocks(vectors: DataFrame, path: str, size: int, width: int) -> DataFrame:
    """Write ``vec_id``, ``label`` and ``vector`` as blocks of up to ``size`` rows; their file names, numbered from 0."""

    def save(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, labels = (np.concatenate([np.asarray(b.column(c)) for b in held]) for c in ("vec_id", "label"))
        whole = np.zeros((len(ids), width), np.int32)
        at = 0
        for b in held:
            lists = b.column("vector")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            values = np.clip(np.floor(SCALE * np.asarray(lists.flatten(), np.float64)), -LARGEST, LARGEST)
            row = np.repeat(np.arange(len(sizes)), sizes)
            whole[at + row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
            at += len(sizes)
        order = np.argsort(labels, kind="stable")
        whole = whole[order]
        name = save_arrays(path, {"ids": ids[order], "labels": labels[order], "vectors": whole.ravel()} | encode(whole))
        return pa.RecordBatch.from_pydict({"file": [name]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], size
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, room))
                batch, room = batch.slice(room), room - held[-1].num_rows
                if not room:
                    yield save(held)
                    held, room = [], size
        if held:
            yield save(held)

    files = stored(vectors.select("vec_id", "label", "vector").mapInArrow(work, "file string"), "negative_blocks")
    return files.select("file", (F.row_number().over(Window.orderBy("file")) - 1).alias("number"))


def usable(vectors: DataFrame, column: str) -> DataFrame:
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(column).isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), F.col(column).cast("array<double>").alias("vector"))
    return whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    column: str = "embedding", rows_at_once: int = ROWS, anchors_at_once: int = ANCHORS,
) -> DataFrame:
    """Negatives for the best positives of each row of ``vectors`` (``vec_id``, ``label``, ``column``) that ``anchors`` selects.

    Scores are inner products of components scaled by 256 and rounded down; equal ones go by ``vec_id``. A positive is one of
    the best other rows of the anchor's label, a negative one of the best rows of other labels that reach between
    ``window[0]`` and ``window[1]`` hundredths of the positive's score. Result: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id`` and both scores.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part. Of rows that share
    an id the one with the smallest label and vector counts. Shorter vectors count as ending in zeros.
    """
    rows = stored(usable(vectors, column), "negative_rows")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width, path = -(-max(longest, 1) // 64) * 64, session.job_dir(vectors.sparkSession, "llm/negative_blocks")
    chunks = write_blocks(rows, path, rows_at_once, width)
    blocks = stored(write_blocks(rows.filter(anchors), path, anchors_at_once, width).toDF("anchors", "block"), "negative_anchors")
    n_blocks = blocks.count()
    # every block of anchors meets every block of rows
    meetings = chunks.select("file", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")) if n_blocks else chunks.select("file", F.lit(0).alias("block")).limit(0)
    pairs = stored(meetings.join(blocks, "block"), "negative_meetings")
    tasks = min(max(pairs.count(), 1), TASKS)

    def others(block: Block, label: int) -> tuple[slice, list[slice]]:
        a, b = (int(x) for x in np.searchsorted(block.labels, (label, label + 1)))
        return slice(a, b), [slice(0, a), slice(b, len(block.ids))]

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everything = np.array([[-(2**62), 2**62]])
        for number, file, anchor_file in each(batches, "block", "file", "anchors"):
            block, asking = Block.read(path, file), Block.read(path, anchor_file)
            for anchor_id, label, vector in zip(asking.ids, asking.labels, asking.vectors):
                ids, found = best(block, [others(block, label)[0]], vector, positives + 1, everything)[0]
                other = ids != anchor_id
                yield result(other.sum(), block=number, anchor_id=anchor_id, positive_id=ids[other], positive_score=found[other])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, anchor_file, wanted in each(batches, "file", "anchors", "wanted"):
            block, asking = Block.read(path, file), Block.read(path, anchor_file)
            place = {anchor_id: i for i, anchor_id in enumerate(asking.ids.tolist())}
            for entry in wanted:
                i = place[entry["anchor_id"]]
                near = [(p["positive_id"], p["positive_score"]) for p in entry["positives"]]
                windows = np.array([(-(-window[0] * score // 100), window[1] * score // 100) for _, score in near])
                found = best(block, others(block, asking.labels[i])[1], asking.vectors[i], negatives, windows)
                for (positive_id, score), (ids, exact) in zip(near, found):
                    yield result(len(ids), anchor_id=entry["anchor_id"], positive_id=positive_id, positive_score=score, negative_id=ids, negative_score=exact)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (
        pairs.repartition(tasks)
        .mapInArrow(find_positives, "block int, anchor_id long, positive_id long, positive_score long")
        .withColumn("rank", F.row_number().over(first))
        .filter(F.col("rank") <= positives)
    )
    entries = near.groupBy("block", "anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    wanted = stored(entries.groupBy("block").agg(F.collect_list(F.struct("anchor_id", "positives")).alias("wanted")), "negative_positives")
    last = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        pairs.join(wanted, "block")
        .repartition(tasks)
        .mapInArrow(find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(last))
        .filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def each(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def result(n: int, **columns) -> pa.RecordBatch:
    """A batch of ``n`` rows from arrays and single values."""
    return pa.RecordBatch.from_pydict({
        name: pa.array(np.broadcast_to(np.asarray(value, np.int32 if name == "block" else np.int64), n)) for name, value in columns.items()
    })
