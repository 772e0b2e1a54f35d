"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared only where they agree on some of the blocks that they are cut into: two that differ in
``r`` bits agree on all blocks but ``r`` at least. Candidates are compared many at a time. Their bits lie in planes, one
for each bit position; a few bitwise counters add up the differences of 64 fingerprints per machine word, and
rows whose every comparison has gone over the limit are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.llm.tables import stored
from quoteflow.llm.words import text_blocks

BITS = 64
SEED = 42
#: Candidates compared together: small groups share a comparison of TOGETHER rows; larger ones are cut into parts.
TOGETHER, PART = 256, 4096
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, length: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    if len(words) <= length:
        return xxh64_intdigest(joined, SEED)
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[length - 1 :])], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", length) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found)], ["doc_id", "print"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, print long")


def near(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have others within ``radius`` bits, and for each a packed bit row that marks those others.

    The counters start so that the last carry appears at ``radius + 1`` differences.
    """
    n, words = len(prints), -(-len(prints) // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, words * 8), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    planes, signs = planes.view(np.uint64), np.where(bits, ALL, np.uint64(0))
    over = np.zeros((n, words * 64), np.uint8)
    over[np.arange(n), np.arange(n)] = 1
    over[:, n:] = 1
    over = np.packbits(over, axis=1, bitorder="little").view(np.uint64)
    width = radius.bit_length()
    rows = np.arange(n)
    counters = [np.full((n, words), ALL if (2**width - 1 - radius) >> i & 1 else 0, np.uint64) for i in range(width)]
    for k in range(0, BITS, 2):
        one, two = planes[k] ^ signs[rows, k, None], planes[k + 1] ^ signs[rows, k + 1, None]
        if width:
            odd = one ^ two  # two differences and the lowest counter add up to one bit and one carry
            carry = one & two | odd & counters[0]
            counters[0] ^= odd
            for counter in counters[1:]:
                counter ^= carry
                carry &= ~counter
            over |= carry
        else:
            over |= one | two
        if k % 8 == 6:
            alive = (over != ALL).any(axis=1)
            if not alive.all():
                rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
    return rows, ~over


def local_roots(prints: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that join what is connected within ``prints``."""
    rows, marks = near(prints, radius)
    place = np.full(len(prints), -1)
    place[rows] = np.arange(len(rows))
    left, found = np.full(marks.shape[1], ALL), []
    for row in rows:
        if not left[row >> 6] >> np.uint64(row & 63) & np.uint64(1):
            continue
        group, front = [np.array([row])], np.array([row])
        left[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        while len(front):
            reached = np.bitwise_or.reduce(marks[place[front]], axis=0) & left
            left &= ~reached
            front = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")) if reached.any() else front[:0]
            group.append(front)
        members = nodes[np.concatenate(group)]
        found.append((members, np.full(len(members), members.min())))
    if not found:
        return nodes[:0], nodes[:0]
    a, b = (np.concatenate(x) for x in zip(*found))
    return a[a != b], b[a != b]


def _masks(radius: int, count: int) -> list[int]:
    """Bit masks, one for each choice of blocks that must agree; cut so that chance agreements stay rare.

    More fingerprints take more blocks, so that longer runs of bits must agree. Any number finds the same links.
    """
    blocks = radius + 2
    while BITS * (blocks - radius) // blocks < min(40, np.log2(max(count, 1)) - 3):
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def link(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints (``node``, ``print``) within ``radius`` bits."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _masks(radius, prints.count())]
    choice = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks))))
    keyed = prints.select("node", "print", choice.alias("key")).select("node", "print", "key.*")
    sizes = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    # a large group is cut into parts, and each pair of parts is compared in a task of its own
    cells = (
        keyed.join(sizes, ["mask", "bits"])
        .select("node", "print", "mask", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("with"))
        .select("node", "print", F.xxhash64("mask", "bits", F.least("own", "with"), F.greatest("own", "with")).alias("cell"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def joined(end: int) -> pa.RecordBatch:
            a, b = local_roots(held[1][:end].view(np.uint64), held[0][:end], radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held = [np.concatenate((old, np.asarray(new))) for old, new in zip(held, batch.columns)]
            while len(held[2]) > TOGETHER:
                # whole cells only: the cell at TOGETHER is taken with all its rows, once its end is there
                end = int(np.searchsorted(held[2], held[2][TOGETHER], side="left")) or int(np.searchsorted(held[2], held[2][0], side="right"))
                if end == len(held[2]):
                    break
                yield joined(end)
                held = [h[end:] for h in held]
        if len(held[2]):
            yield joined(len(held[2]))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, length: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``documents``.

    Texts are lower-cased (A-Z) and cut into shingles of ``length`` words. Fingerprints of ``radius`` or fewer
    differing bits are linked; a component is named for the smallest ``doc_id`` that links lead to. Null and empty
    texts have fingerprint 0 and are linked like any other. Repeated rows are repeated in the result. Rows without a
    ``doc_id`` get the component of equal fingerprints that have one, else null.
    """
    prints = stored(fingerprints(documents, length), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "simhash_distinct")
    found = connected_components(link(distinct.filter("node IS NOT NULL"), radius))
    named = distinct.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, length: int = 4, radius: int = 4) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near duplicates; of rows that share an id, any one.

    Rows without a ``doc_id`` can't be told apart and all stay.
    """
    first = near_duplicates(documents, length, radius).filter("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(documents.filter("doc_id IS NULL"))
