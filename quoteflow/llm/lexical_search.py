"""Ranked search for words with an inverted index whose blocks can be skipped.

The index is cut into shards of bounded size, each a file in the shared folder. A word's list of documents lies in packed
blocks, and with each block the highest score that any of its documents gets from the word. A search takes the
words with the highest possible scores first. Once the words that are left can't lift a new document into the result,
they only matter for documents found already; of those, a block's highest score rules out most before it is unpacked.
Each shard returns its best documents, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import session
from quoteflow.llm.ngram_model import hash_words
from quoteflow.llm.tables import map_arrays, save_arrays, stored
from quoteflow.llm.words import ALPHANUMERIC, split_words, text_blocks, translate

SHARD_BYTES = 32 << 20
BLOCK = 64
#: Words of queries that one pass over the index answers together.
QUERY_WORDS = 500_000
TASKS = 10_000


def count_words(texts: pa.Array) -> np.ndarray:
    """Words of letters and digits in each text."""
    plain = translate(texts, ALPHANUMERIC)
    edges = np.frombuffer(plain.buffers()[1], np.int64)[: len(plain) + 1]
    inside = np.frombuffer(plain.buffers()[2], np.uint8) != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    begins[first] = inside[first]
    return np.diff(np.concatenate(([0], np.cumsum(begins)))[edges])


class Packed:
    """Small whole numbers in blocks, each block with as many bits a number as its largest one needs."""

    @staticmethod
    def pack(name: str, values: np.ndarray, blocks: np.ndarray) -> dict[str, np.ndarray]:
        """``values`` of consecutive ``blocks`` (the places where they begin, and the end)."""
        sizes, widths = np.diff(blocks), np.zeros(len(blocks) - 1, np.int64)
        if len(sizes):
            widths = np.ceil(np.log2(np.maximum.reduceat(values, blocks[:-1]) + 1.0)).astype(np.int64)
        begins = np.concatenate(([0], np.cumsum(sizes * widths)))
        width = np.repeat(widths, sizes)
        at = np.repeat(begins[:-1], sizes) + (np.arange(len(values)) - np.repeat(blocks[:-1], sizes)) * width
        words, shift = np.zeros((int(begins[-1]) >> 6) + 2, np.uint64), (at & 63).astype(np.uint64)
        bits = values.astype(np.uint64)
        np.add.at(words, at >> 6, bits << shift)
        over = (at & 63) + width > 64
        np.add.at(words, (at[over] >> 6) + 1, bits[over] >> (np.uint64(64) - shift[over]))
        return {f"{name} bits": words, f"{name} begins": begins, f"{name} widths": widths.astype(np.uint8)}

    def __init__(self, name: str, parts: dict[str, np.ndarray]):
        self.bits, self.begins, self.widths = parts[f"{name} bits"], parts[f"{name} begins"], parts[f"{name} widths"]

    def unpack(self, block: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The numbers at some places of some blocks."""
        width = self.widths[block].astype(np.int64)
        at = self.begins[block] + place * width
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        high = np.where(shift > 0, self.bits[word + 1] << (np.uint64(64) - np.maximum(shift, 1)), 0)
        return ((self.bits[word] >> shift | high) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))).astype(np.int64)


def part(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a word that occurs ``tf`` times adds to a document's score, before the word's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * damping)


def build_shard(ids: np.ndarray, texts: pa.Array, documents: int, words: int) -> dict[str, np.ndarray]:
    """The index of a few texts, of ``documents`` with ``words`` in all."""
    starts, codes, distinct = split_words(texts, ALPHANUMERIC)
    hashes = hash_words(distinct)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    length = np.diff(starts)
    damping = 50 + 50 * length * documents // max(words, 1)
    pairs, tf = np.unique(rank[codes] * len(ids) + np.repeat(np.arange(len(ids)), length), return_counts=True)
    term, doc = np.divmod(pairs, max(len(ids), 1))
    first = np.searchsorted(term, np.arange(len(order) + 1))
    begins = np.flatnonzero((np.arange(len(term)) - first[term]) % BLOCK == 0)
    blocks = np.append(begins, len(term))
    highest = np.maximum.reduceat(part(tf, damping[doc]), begins) if len(begins) else begins
    return {
        "ids": ids, "damping": damping, "terms": hashes[order], "found in": np.diff(first), "lists": np.searchsorted(begins, first),
        "blocks": blocks, "first": doc[begins], "highest": highest,
    } | Packed.pack("documents", doc - np.repeat(doc[begins], np.diff(blocks)), blocks) | Packed.pack("counts", tf - 1, blocks)


class Shard:
    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts, self.documents, self.counts = parts, Packed("documents", parts), Packed("counts", parts)
        self.ids, self.damping, self.blocks, self.first, self.highest = (parts[c] for c in ("ids", "damping", "blocks", "first", "highest"))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The places of words in the shard's list of words, -1 for those that it lacks."""
        terms = self.parts["terms"]
        if not len(terms):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        return np.where(terms[place] == hashes, place, -1)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks and what the blocks' word adds to each."""
        sizes = self.blocks[blocks + 1] - self.blocks[blocks]
        block = np.repeat(blocks, sizes)
        place = np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        docs = self.first[block] + self.documents.unpack(block, place)
        return docs, part(self.counts.unpack(block, place) + 1, self.damping[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best documents for some words of the shard, as (ids, scores)."""
        begins, ends = self.parts["lists"][terms], self.parts["lists"][terms + 1]
        bounds = weights * np.array([self.highest[a:b].max() for a, b in zip(begins, ends)], np.int64)
        order = np.argsort(-bounds)
        left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the words from each on can add
        totals, least, step = np.zeros(len(self.ids), np.int64), 1, 0
        while step < len(order) and left[step] >= least:
            docs, added = self.read(np.arange(begins[order[step]], ends[order[step]]))
            totals[docs] += weights[order[step]] * added
            step += 1
            if len(totals) > most and left[step] < left[0] / 2:
                least = max(least, int(np.partition(totals, -most)[-most]))
        alive = np.flatnonzero(totals + left[step] >= least)
        for i, after in zip(order[step:], left[step + 1 :]):
            block = begins[i] + np.searchsorted(self.first[begins[i] : ends[i]], alive, side="right") - 1
            held = block >= begins[i]
            bound = np.where(held, weights[i] * self.highest[np.maximum(block, 0)], 0)
            near = totals[alive] + bound + after >= least
            alive, block, held = alive[near], block[near], held[near]
            docs, added = self.read(np.unique(block[held]))
            totals[docs] += weights[i] * added
            if len(alive) > most:
                least = max(least, int(np.partition(totals[alive], -most)[-most]))
        alive = alive[totals[alive] >= least]
        best = alive[np.lexsort((self.ids[alive], -totals[alive]))[:most]]
        return self.ids[best], totals[best]


class Index(NamedTuple):
    """The files of all shards, and how many documents with words and words there are."""

    path: str
    shards: DataFrame
    documents: int
    words: int


def build_index(documents: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> Index:
    """Index the whole texts of ``documents`` (``doc_id``, ``text``) below ``path``, a shared folder.

    Words are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z. Null texts have none. Rows
    without an id are left out; repeated rows are documents of their own.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = count_words(block.column("text"))
            yield pa.RecordBatch.from_pydict({"documents": [int((found > 0).sum())], "words": [int(found.sum())]})

    sums = texts.mapInArrow(count, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    total, words = (n or 0 for n in sums)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=shard_bytes):
            name = save_arrays(path, build_shard(np.asarray(block.column("doc_id")), block.column("text"), total, words))
            yield pa.RecordBatch.from_pydict({"shard": [name]})

    return Index(path, stored(texts.mapInArrow(build, "shard string"), "search_index"), total, words)


class Queries(NamedTuple):
    """Query ``i`` has the words ``terms[starts[i]:starts[i + 1]]``, places in ``hashes``."""

    ids: list
    starts: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size, each with its distinct words."""

    def build(rows: list) -> Queries:
        starts, codes, words = split_words(pa.array([r["text"] for r in rows], pa.string()), ALPHANUMERIC)
        distinct = [np.unique(codes[a:b]) for a, b in zip(starts, starts[1:])]
        edges = np.cumsum([0, *(len(d) for d in distinct)])
        return Queries([r["item_id"] for r in rows], edges, np.concatenate(distinct).astype(np.int64), hash_words(words))

    held, size = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        held.append(row)
        size += len((row["text"] or "").split()) + 1
        if size >= QUERY_WORDS:
            yield build(held)
            held, size = [], 0
    if held:
        yield build(held)


def search(index: Index, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents for each row of ``queries`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document's score adds up what each distinct word of the query gives it: more for rare words, for more occurrences
    and in shorter documents. Equal scores go by ``doc_id``; documents without any of the words are left out. Queries are
    answered in blocks, each written before the next is read. A query without words has no result.
    """
    found = [_pass(index, block, most) for block in query_blocks(queries)]
    kind = queries.schema["item_id"].dataType.simpleString()
    result = queries.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part_found in found:
        result = result.union(part_found)
    return result


def _pass(index: Index, block: Queries, most: int) -> DataFrame:
    """The results of one block of queries."""
    spark = index.shards.sparkSession
    shards = index.shards.repartition(min(max(index.shards.count(), 1), TASKS))
    sent, path = spark.sparkContext.broadcast(block), index.path

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(sent.value.hashes), np.int64)
        for shard in opened(batches, path):
            place = shard.find(sent.value.hashes)
            sums[place >= 0] += shard.parts["found in"][place[place >= 0]]
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"term": held, "n": sums[held]})

    weights = np.zeros(len(block.hashes), np.int64)
    for row in shards.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        weights[row["term"]] = int(1000 * log((2 * index.documents + 2) / (2 * row["n"] + 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        for shard in opened(batches, path):
            places = shard.find(queries.hashes)
            for query, (a, b) in enumerate(zip(queries.starts, queries.starts[1:])):
                terms = queries.terms[a:b]
                terms = terms[places[terms] >= 0]
                if len(terms):
                    ids, scores = shard.search(places[terms], weights[terms], most)
                    yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), query), "doc_id": ids, "score": scores})

    merged = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = shards.mapInArrow(best, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(merged)).filter(F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, item_id {'string' if any(isinstance(i, str) for i in block.ids) else 'long'}")
    result = stored(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"), "search_results")
    sent.destroy()
    return result


def opened(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[Shard]:
    for batch in batches:
        for name in batch.column("shard").to_pylist():
            yield Shard(map_arrays(path, name))


def rank_documents(documents: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """:func:`search` in an index made of ``documents``."""
    return search(build_index(documents, session.job_dir(documents.sparkSession, "llm/search_index")), queries, most)
