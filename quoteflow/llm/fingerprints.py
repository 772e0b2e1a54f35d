"""Fingerprints that tell how alike two texts are, and groups of documents that are nearly the same.

A text is taken as its set of word shingles. Each of many random permutations of all hashes picks the set's smallest
member (MinHash), and two texts agree on a pick as often as their sets overlap. The fingerprint keeps eight bits of every
pick. To find near duplicates, picks are joined in bands: texts that agree on a whole band are candidates, and their
shingles are compared to confirm it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quoteflow.llm.components import connected_components
from quoteflow.llm.ngram_model import hash_words
from quoteflow.llm.tables import stored
from quoteflow.llm.words import split_words, text_blocks

LENGTH, SIMILARITY = 5, 0.8
#: Of texts that are 0.8 alike, 1 in 14,000 pairs agree on none of 24 bands of 5 picks.
BANDS, PICKS = 24, 5
SEED = 42
LINKS_PER_TASK = 250_000
NONE = np.uint64(2**64 - 1)
Prepare = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def shingles(texts: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Where the shingles of each text start, and their hashes; a text with fewer words has one, without words none."""
    starts, codes, words = split_words(texts)
    hashes = hash_words(words)[codes]
    sizes = np.diff(starts)
    counts = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    begins = np.concatenate(([0], np.cumsum(counts)))
    first = np.arange(begins[-1]) + np.repeat(starts[:-1] - begins[:-1], counts)
    end, found = np.repeat(starts[1:], counts), np.zeros(len(first), np.uint64)
    for i in range(length):
        inside = first + i < end
        found = found * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, hashes[np.minimum(first + i, len(hashes) - 1)], 0)
        found ^= found >> np.uint64(29)
    return begins, found


def picks(begins: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The smallest member of each text's set under every permutation ``x -> a * x + b`` of the 64-bit numbers."""
    draw = np.random.default_rng(SEED)
    least = np.full((len(begins) - 1, BANDS * PICKS), NONE)
    filled = np.diff(begins) > 0
    if filled.any():
        for i in range(BANDS * PICKS):
            a, b = draw.integers(0, 2**64, 2, np.uint64)
            least[filled, i] = np.minimum.reduceat(hashes * (a | np.uint64(1)) + b, begins[:-1][filled])
    return least


def eight_bits(least: np.ndarray) -> np.ndarray:
    return (least >> np.uint64(24)).astype(np.uint8)


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the texts of two arrays of fingerprints are, row by row; agreement by chance is taken off."""
    return np.maximum((a == b).mean(axis=1) * 256 - 1, 0) / 255


def as_text(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def fingerprints(documents: DataFrame, *others: str, prepare: Prepare | None = None, schema: str | None = None) -> DataFrame:
    """``fingerprint`` (hex digits) of each row's ``text``, with ``bands`` for joins and ``same``, a hash of its set of shingles.

    ``others`` are columns with other versions of the text. Of each, say ``edited``, ``edited_fingerprint`` is its
    fingerprint and ``near_edited`` tells how alike it is to the text. All columns but the texts are kept.
    ``prepare`` first turns the batches of a task into those with the texts, of ``schema``, in the same Python process.
    """
    given = StructType.fromDDL(schema) if schema else documents.schema
    kept = [c for c in given.names if c != "text" and c not in others]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for block in text_blocks(prepare(batches) if prepare else batches):
            begins, hashes = shingles(block.column("text"))
            least = picks(begins, hashes)
            bands = least.reshape(len(least), BANDS, PICKS) @ np.array([3, 5, 7, 11, 13], np.uint64) ^ np.arange(BANDS, dtype=np.uint64)
            same = np.array([xxh3_64_intdigest(np.unique(hashes[a:b]).tobytes()) for a, b in zip(begins, begins[1:])], np.uint64)
            own, columns = eight_bits(least), {c: block.column(c) for c in kept}
            columns |= {"fingerprint": as_text(own), "bands": lists(bands.view(np.int64)), "same": same.view(np.int64)}
            versions = [eight_bits(picks(*shingles(block.column(c)))) for c in others]
            for name, version in zip(others, versions):
                columns |= {f"{name}_fingerprint": as_text(version), f"near_{name}": alike(own, version)}
            yield pa.RecordBatch.from_pydict(columns)

    fields = "fingerprint string, bands array<long>, same long" + "".join(f", {c}_fingerprint string, near_{c} double" for c in others)
    return documents.mapInArrow(work, StructType([given[c] for c in kept] + StructType.fromDDL(fields).fields))


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), rows.ravel())


def sets_of(documents: DataFrame) -> DataFrame:
    """``node`` and ``shingles``, the sorted set of the text's shingles as 32-bit hashes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            begins, hashes = shingles(block.column("text"))
            sets = [np.unique((hashes[a:b] >> np.uint64(32)).astype(np.uint32)) for a, b in zip(begins, begins[1:])]
            edges = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"node": block.column("node"), "shingles": pa.ListArray.from_arrays(edges, np.concatenate(sets).view(np.int32))})

    return documents.mapInArrow(work, "node long, shingles array<int>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with ``overlap``, the part of their shingles that they share."""
    both = pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return stored(both.select("a", "b", (common / (F.size("a_set") + F.size("b_set") - common)).alias("overlap")), "fingerprint_pairs")


def rare_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of a different ``group`` that share one of the rarest shingles of each.

    Sets that overlap enough can't miss each other: only a few shingles of a set may be absent from the other one.
    """
    single = sets.select("node", "group", F.explode("shingles").alias("shingle"))
    counted = single.join(single.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    ordered = counted.groupBy("node", "group").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
    few = F.size("all") - F.ceil(F.size("all") * similarity - 1e-9).cast("int") + 1
    firsts = ordered.select("node", "group", F.size("all").alias("size"), F.posexplode(F.slice("all", 1, few)).alias("at", "s"))
    rare = stored(firsts.filter("s.n > 1").select("s.shingle", "node", "group", "size", (F.col("size") - F.col("at")).alias("rest")), "fingerprint_rare")
    left, right = (rare.toDF(*(f"{side}_{c}" for c in rare.columns)) for side in "ab")
    # what both have from the first shared shingle on bounds what they share
    enough = F.least("a_rest", "b_rest") >= (F.col("a_size") + F.col("b_size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = left.join(right, F.expr("a_shingle = b_shingle AND a_node < b_node AND a_group <> b_group") & enough)
    return pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def group(prints: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``same`` and ``component_id`` for the :func:`fingerprints` of ``documents``.

    Equal sets count once. In every band, the texts that agree are first compared with one of them, the smallest id. Where
    that leaves several groups, all pairs of texts that may still link two of them are compared.
    """
    nodes = stored(prints.filter("doc_id IS NOT NULL").groupBy("same").agg(F.min(F.struct("doc_id", "bands")).alias("n")).select("same", F.col("n.doc_id").alias("node"), "n.bands"), "fingerprint_nodes")
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    leaders = keyed.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).filter("lead < last").select("band", "lead")
    # few texts agree with others; all that follows is about them. Written, the leaders' size is known before the join is planned
    shared = stored(keyed.join(stored(leaders, "fingerprint_leaders"), "band"), "fingerprint_bands")
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(stored(shared.select("node").distinct(), "fingerprint_shared"), "node", "left_semi")
    sets = stored(sets_of(texts).dropDuplicates(["node"]), "fingerprint_sets")
    led = compared(shared.filter("lead < node").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(), sets)
    first = led.filter(F.col("overlap") >= similarity).select("a", "b")
    groups = stored(connected_components(first, LINKS_PER_TASK), "fingerprint_groups")
    members = stored(shared.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("group")), "fingerprint_members")
    # bands whose texts are all in one group are done
    apart = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
    open_sets = sets.join(members.join(apart, "band").select("node", "group").distinct(), "node")
    second = compared(rare_pairs(open_sets, similarity), sets)
    links = groups.select("component", "node").union(second.filter(F.col("overlap") >= similarity).select("a", "b")).toDF("a", "b")
    return nodes.join(connected_components(links, LINKS_PER_TASK), "node", "left").select("same", F.coalesce("component", "node").alias("component_id"))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) of every row of ``documents``.

    Null texts count as empty, and texts without words are all alike. Repeated rows are repeated in the result. Rows
    without an id get the group of an equal text that has one, else null. Different texts must not share an id.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(fingerprints(texts), "fingerprints")
    return prints.join(group(prints, texts, similarity), "same", "left").select("doc_id", "fingerprint", "component_id")


def likeness(pairs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add ``name``: how alike the texts of two fingerprints are; null if either is."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.and_(batch.column(a).is_valid(), batch.column(b).is_valid())
            prints = [np.frombuffer(bytes.fromhex("".join(batch.filter(known).column(c).to_pylist())), np.uint8).reshape(-1, BANDS * PICKS) for c in (a, b)]
            known = known.to_numpy(zero_copy_only=False)
            found = np.zeros(len(known))
            found[known] = alike(*prints)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, mask=~known)], [*batch.schema.names, name])

    return pairs.mapInArrow(work, StructType([*pairs.schema.fields, StructField(name, DoubleType())]))
