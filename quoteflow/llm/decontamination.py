"""Finding benchmark passages in training documents with an FM-index for each shard of documents.

A shard is a few megabytes of text within one task. Only runs of words that benchmarks use can hold a passage,
so those runs alone are indexed: their suffixes are sorted, and the words before them in that order are kept in a
wavelet matrix. All passages are then searched backwards at once, word by word, and their places are found from
a sample of the suffix positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quoteflow.llm.tables import stored
from quoteflow.llm.words import ALPHANUMERIC, result_batch, result_type, split_words, text_blocks, with_row

WINDOW = 10
#: Benchmarks go to the executors in blocks of so many words, each searched in a pass of its own.
BLOCK_WORDS = 500_000
SAMPLED = 32


class WaveletMatrix:
    """Ranks and symbols of a sequence of small integers, one bit vector for each of their bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = symbols >> bit & 1
            self.levels.append(np.concatenate(([0], np.cumsum(ones, dtype=np.int32))))
            self.zeros.append(len(ones) - int(self.levels[-1][-1]))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        low, high = np.zeros_like(ends), ends
        for bit, ones, zeros in zip(range(len(self.levels) - 1, -1, -1), self.levels, self.zeros):
            right = symbols >> bit & 1 == 1
            low = np.where(right, zeros + ones[low], low - ones[low])
            high = np.where(right, zeros + ones[high], high - ones[high])
        return high - low

    def at(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros_like(places)
        for ones, zeros in zip(self.levels, self.zeros):
            bit = ones[places + 1] - ones[places]
            places = np.where(bit == 1, zeros + ones[places], places - ones[places])
            found = found << 1 | bit
        return found


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the sorted length until all differ."""
    n, step = len(symbols), 1
    ranks = symbols.astype(np.int64) + 1
    while True:
        keys = ranks * (int(ranks.max(initial=0)) + 1)
        keys[: max(0, n - step)] += ranks[step:]
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate(([1], ordered[1:] != ordered[:-1])).cumsum()[:n]
        ranks[order] = new
        if n == 0 or new[-1] == n:
            return order
        step *= 2


class FMIndex:
    """Backward search over a sequence of symbols from 1 to ``top``; 0 separates its parts."""

    def __init__(self, symbols: np.ndarray, top: int):
        symbols = np.append(symbols + 1, 0)  # an end of its own keeps walks back over the parts right
        order = sort_suffixes(symbols)
        self.before = WaveletMatrix(symbols[order - 1], int(top + 1).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top + 2))))
        kept = order % SAMPLED == 0
        self.sampled, self.positions = np.concatenate(([0], np.cumsum(kept))), order[kept]
        self.size = len(symbols)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as (phrase, position); a phrase is a row of symbols, filled up with 0 in front."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            step = phrases[alive, column] > 0
            symbols = phrases[alive, column] + 1
            low = np.where(step, self.first[symbols] + self.before.rank(symbols, low), low)
            high = np.where(step, self.first[symbols] + self.before.rank(symbols, high), high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(alive, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes by their rows: walk back until one is sampled."""
        found, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows + 1] > self.sampled[rows]
            found[open_[known]] = self.positions[self.sampled[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbols = self.before.at(rows)
            rows, steps = self.first[symbols] + self.before.rank(symbols, rows), steps + 1
        return found


class Phrases(NamedTuple):
    """Distinct windows of benchmark items: word numbers from 1, filled up with 0 in front, and who holds them.

    ``last`` if no more items follow.
    """

    words: pa.Array
    symbols: np.ndarray
    owners: list[tuple[int, ...]]
    last: bool


def benchmark_phrases(benchmark: DataFrame, window: int = WINDOW) -> Iterator[Phrases]:
    """The windows of all items, in blocks of bounded size, one at least; items without words have none."""

    def build(rows: list, last: bool) -> Phrases:
        starts, codes, words = split_words(pa.array([r["text"] for r in rows], pa.string()), ALPHANUMERIC)
        owners: dict[tuple[int, ...], set[int]] = {}
        for row, a, b in zip(rows, starts, starts[1:]):
            item = tuple((codes[a:b].astype(np.int64) + 1).tolist())
            for i in range(max(1, len(item) - window + 1) if item else 0):
                owners.setdefault((0,) * (window - len(item)) + item[i : i + window], set()).update(() if row["item_id"] is None else (row["item_id"],))
        symbols = np.array(list(owners), np.int64).reshape(-1, window)
        return Phrases(words, symbols, [tuple(o) for o in owners.values()], last)

    held, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        held.append(row)
        size += len((row["text"] or "").split())
        if size >= BLOCK_WORDS:
            yield build(held, False)
            held, size = [], 0
    yield build(held, True)


def search_shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a few texts: where their words start, and each occurrence's first word, length and phrase."""
    starts, codes, words = split_words(texts, ALPHANUMERIC)
    numbers = pc.fill_null(pc.add(pc.index_in(words, value_set=phrases.words), 1), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.count_nonzero(phrases.symbols, axis=1)
    none = np.empty(0, np.int64)
    if not len(codes) or not len(lengths):
        return starts, none, none, none
    # a run ends at a foreign word or at the end of a text
    symbols = numbers[codes]
    inside = symbols > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = starts[:-1][starts[:-1] < len(codes)]
    opens[firsts] = inside[firsts]
    run = np.cumsum(opens) * inside
    kept = np.flatnonzero((np.bincount(run)[run] >= lengths.min()) & inside)
    if not len(kept):
        return starts, none, none, none
    # each run is followed by a 0
    place = np.arange(len(kept)) + np.concatenate(([0], np.cumsum(np.diff(run[kept]) > 0)))
    sequence = np.zeros(place[-1] + 1, np.int64)
    sequence[place] = symbols[kept]
    origin = np.zeros(len(sequence), np.int64)
    origin[place] = kept
    phrase, position = FMIndex(sequence, len(phrases.words)).find(phrases.symbols)
    return starts, origin[position], lengths[phrase], phrase


def find_benchmarks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, whole: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` of every row of ``documents``; if ``whole``, ``row`` with all of it.

    Texts are compared as lower-case words of letters and digits. A benchmark item is found by any ``window``
    consecutive words of it, or by all of them if it has fewer. ``spans`` are the merged ranges of words to remove
    (``first``, and ``end`` after the last one), ``items`` the ids found, both ascending. Null texts have no words. Repeated
    rows stay; an item without an id still marks its spans. If the items fill several blocks, what a pass finds is written
    and its block released before the next is read.
    """
    fields = "doc_id long, text string, n_words long, spans array<struct<first:int,end:int>>, items array<long>"
    found = with_row(documents, whole)
    for block in benchmark_phrases(benchmark, window):
        sent = documents.sparkSession.sparkContext.broadcast(block)
        found = _pass(found, sent, fields)
        if not block.last:
            found = stored(found, "benchmark_spans")
            sent.destroy()
        del block, sent
    return found.drop("text")


def _pass(documents: DataFrame, sent: Broadcast[Phrases], fields: str) -> DataFrame:
    """Search one block of phrases and merge what it finds with what earlier passes found."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            starts, first, length, phrase = search_shard(block.column("text"), sent.value)
            change = np.zeros(starts[-1] + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + length, -1)
            rows = np.searchsorted(starts, first, side="right") - 1
            items: dict[int, set[int]] = {}
            for row, p in set(zip(rows.tolist(), phrase.tolist())):
                items.setdefault(row, set()).update(sent.value.owners[p])
            earlier = zip(block.column("spans").to_pylist(), block.column("items").to_pylist()) if "spans" in block.schema.names else None
            spans, ids = [], []
            hit = np.cumsum(change) > 0
            for row, (a, b) in enumerate(zip(starts, starts[1:])):
                old_spans, old_items = next(earlier) if earlier else ((), ())
                if row not in items and not old_spans:
                    spans.append([])
                    ids.append([])
                    continue
                own = hit[a:b].copy()
                for s in old_spans:
                    own[s["first"] : s["end"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0])))).tolist()
                spans.append([{"first": f, "end": e} for f, e in zip(edges[::2], edges[1::2])])
                ids.append(sorted(items.get(row, set()) | set(old_items)))
            kinds = (pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])), pa.list_(pa.int64()))
            found = {"n_words": pa.array(np.diff(starts), pa.int64()), "spans": pa.array(spans, kinds[0]), "items": pa.array(ids, kinds[1])}
            yield result_batch(block, {"doc_id": block.column("doc_id"), "text": block.column("text")} | found)

    return documents.mapInArrow(work, result_type(documents, fields))
