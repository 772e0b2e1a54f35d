"""Removing long strings that already occur earlier in a corpus, to the byte.

Strings of ``LENGTH`` bytes start at every byte, too many to sort. Each is known by the smallest hash of the ``GRAM``-byte
strings within it, which equal strings share. First those grams are counted; only text whose gram occurs again goes on.
Its suffixes are dealt to tasks by sampled splitters over their grams, sorted there in corpus order, and every string that
was there before is marked. Equal grams never lie on both sides of a boundary between tasks.

A line that very many documents hold would bring all strings around it to one task. Strings with such a common gram are dealt
by a hash of the whole string instead, and the first place of each that occurs again is kept in shared files, where
tasks look up whether a string was there before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import session
from quoteflow.llm.ngram_model import SHARD_WORDS, by_shard, shard_arrays, top_bits, write_shards
from quoteflow.llm.tables import stored
from quoteflow.llm.words import text_blocks, translate

LENGTH, GRAM = 100, 32
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text, and candidate strings, that a task looks at together.
TEXT_BYTES, TOGETHER = 1 << 20, 1 << 20
#: A gram with more places than this is common.
COMMON = 1 << 16


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on; built from halves, quarters and so on."""
    part, size, power = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1, BASE
    done, covered = None, 0
    while True:
        if length & size:
            if done is None:
                done = part
            else:
                n = max(0, len(data) - covered - size + 1)
                done = done[:n] * power + part[covered : covered + n]
            covered += size
        if covered == length:
            break
        n = max(0, len(part) - size)
        part, size, power = part[:n] * power + part[size : size + n], 2 * size, power * power
    done = (done ^ done >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return done ^ done >> np.uint64(32)


def _over(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of ``width`` neighbours from each place on."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def smallest_grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For some texts in one array: hashes of all grams, the smallest for each string, and which strings lie in one text."""
    grams = rolling(data, GRAM)
    least = _over(grams, LENGTH - GRAM + 1, np.minimum)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(starts) >= LENGTH
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - LENGTH + 1, -1)
    return grams, least, np.cumsum(inside)[: len(least)] > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for block in text_blocks(batches, limit=TEXT_BYTES):
        texts = translate(block.column("text"), None)
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        if len(data) >= LENGTH:
            yield block, data, np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the places whose gram stands for a string that holds it."""
    for _, data, starts in _blocks(batches):
        grams, least, inside = smallest_grams(data, starts)
        width = LENGTH - GRAM + 1
        edge = np.zeros(width - 1, np.uint64)
        chosen = _over(np.concatenate((edge, np.where(inside, least, 0), edge)), width, np.maximum) == grams
        found, n = np.unique(grams[chosen], return_counts=True)
        yield pa.RecordBatch.from_pydict({"gram": found.view(np.int64), "n": n})


def _runs(flags: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last places of the runs of true flags over which ``same`` values don't change."""
    opens, closes = flags.copy(), flags.copy()
    if len(flags) > 1:
        change = np.logical_or.reduce([s[1:] != s[:-1] for s in same]) if same else np.zeros(len(flags) - 1, bool)
        opens[1:] &= ~flags[:-1] | change
        closes[:-1] &= ~flags[1:] | change
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _strings(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all strings that start in some runs of places, with the run and place of each."""
    sizes = end - first
    run = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(run)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return rolling(data, LENGTH)[place], run, place


def _firsts(string: np.ndarray, doc_id: np.ndarray, at: np.ndarray, n: np.ndarray, twice: np.ndarray) -> dict[str, np.ndarray]:
    """The first place of each string, how often it occurs, and if it is at its first place twice, in rows that share an id."""
    order = np.lexsort((at, doc_id, string))
    string, doc_id, at, n, twice = string[order], doc_id[order], at[order], n[order], twice[order].astype(bool)
    other = string[1:] != string[:-1]
    new = np.flatnonzero(np.append(True, other))
    again = np.append(~other & (doc_id[1:] == doc_id[:-1]) & (at[1:] == at[:-1]), False)
    return {"string": string[new], "doc_id": doc_id[new], "at": at[new], "n": np.add.reduceat(n, new), "twice": (twice | again)[new]}


def _string_level(_: int, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    found = _firsts(columns["string"].view(np.uint64), *(columns[c] for c in ("doc_id", "at", "n", "twice")))
    return {name: values[found["n"] > 1] for name, values in found.items()}


def _spans(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``doc_id``, ``first``, ``end``: bytes covered by strings that start earlier, in pieces."""
    path = session.job_dir(documents.sparkSession, "llm/repeated_grams")
    total, places = repeated.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("n") > COMMON, F.col("n"))), F.lit(0))).first()
    bits = max(0, total // SHARD_WORDS).bit_length()

    def gram_level(_: int, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.argsort(columns["gram"].view(np.uint64))
        return {"grams": columns["gram"].view(np.uint64)[order], "common": columns["n"][order] > COMMON}

    names = write_shards(repeated, top_bits("gram", bits), 1 << bits, path, gram_level)

    def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of strings whose gram occurs again: gram, text, first place, end, and whether the gram is common."""
        _, least, inside = smallest_grams(data, starts)
        text = np.searchsorted(starts, np.arange(len(least)), side="right")
        first, end = _runs(inside, least, text)
        again, common = np.zeros(len(first), bool), np.zeros(len(first), bool)
        for shard, rows in by_shard(least[first], bits):
            if shard in names:
                level, wanted = shard_arrays(path, names[shard]), least[first[rows]]
                place = np.minimum(np.searchsorted(level["grams"], wanted), len(level["grams"]) - 1)
                again[rows], common[rows] = level["grams"][place] == wanted, level["common"][place]
        first, end = first[again], end[again]
        return least[first], text[first] - 1, first, end, common[again]

    def common_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, starts in _blocks(batches):
            _, row, first, end, common = runs(data, starts)
            if common.any():
                string, run, place = _strings(data, first[common], end[common])
                row = row[common][run]
                found = _firsts(string, np.asarray(block.column("doc_id"))[row], place - starts[row], np.ones(len(row), np.int64), np.zeros(len(row), bool))
                yield pa.RecordBatch.from_pydict(found | {"string": found["string"].view(np.int64), "twice": found["twice"].astype(np.int32)})

    # a place stands for this many strings at most
    string_bits = max(0, places * (LENGTH - GRAM + 1) // (4 * SHARD_WORDS)).bit_length()
    known: dict[int, str] = {}
    if places:
        strings = documents.mapInArrow(common_strings, "string long, doc_id long, at long, n long, twice int")
        known = write_shards(strings, top_bits("string", string_bits), 1 << string_bits, path, _string_level)

    def common_spans(doc_ids: np.ndarray, data: np.ndarray, starts: np.ndarray, row: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        string, run, place = _strings(data, first, end)
        row, old = row[run], np.zeros(len(run), bool)
        for shard, rows in by_shard(string, string_bits):
            level = shard_arrays(path, known[shard])
            if len(level["string"]):
                at = np.minimum(np.searchsorted(level["string"], string[rows]), len(level["string"]) - 1)
                own = (level["doc_id"][at] == doc_ids[row[rows]]) & (level["at"][at] == (place - starts[row])[rows]) & ~level["twice"][at]
                old[rows] = (level["string"][at] == string[rows]) & ~own
        a, b = _runs(old, run)
        at = (place - starts[row])[a]
        return pa.RecordBatch.from_pydict({
            "gram": string[a].view(np.int64),
            "doc_id": doc_ids[row[a]],
            "at": at,
            "end": at + b - a + LENGTH - 1,
            "bytes": pa.nulls(len(a), pa.binary()),
        })

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings to compare; for those with a common gram the spans that are found already, with their ``end``."""
        for block, data, starts in _blocks(batches):
            gram, row, first, end, common = runs(data, starts)
            doc_ids, raw = np.asarray(block.column("doc_id")), data.tobytes()
            if common.any():
                yield common_spans(doc_ids, data, starts, row[common], first[common], end[common])
                gram, row, first, end = gram[~common], row[~common], first[~common], end[~common]
            yield pa.RecordBatch.from_pydict({
                "gram": gram.view(np.int64),
                "doc_id": doc_ids[row],
                "at": first - starts[row],
                "end": pa.nulls(len(row), pa.int64()),
                "bytes": pa.array([raw[a : b + LENGTH - 1] for a, b in zip(first.tolist(), end.tolist())], pa.binary()),
            })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, seen = None, np.empty(0, np.uint64)  # strings met so far of the last gram
        for block in text_blocks(batches, "bytes", TOGETHER):
            if block.column("bytes").null_count:
                found = block.filter(pc.is_valid(block.column("end")))
                yield pa.RecordBatch.from_pydict({"doc_id": found.column("doc_id"), "first": found.column("at"), "end": found.column("end")})
                block = block.filter(pc.is_null(block.column("end")))
                if not block.num_rows:
                    continue
            sizes = np.array([len(b.as_buffer()) for b in block.column("bytes")]) - LENGTH + 1
            data = np.frombuffer(b"".join(b.as_py() for b in block.column("bytes")), np.uint8)
            grams, begins = np.asarray(block.column("gram")), np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
            record = np.repeat(np.arange(len(sizes)), sizes)
            offset = np.arange(len(record)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            strings = rolling(data, LENGTH)[begins[record] + offset]
            known, firsts = np.unique(strings, return_index=True)
            old = np.ones(len(strings), bool)
            old[firsts] = False
            if grams[0] == gram:
                old[firsts[np.isin(known, seen)]] = True
            last = strings[grams[record] == grams[-1]]
            seen = np.unique(np.concatenate((seen, last)) if grams[-1] == gram else last)
            gram = grams[-1]
            a, b = _runs(old, record)
            at = np.asarray(block.column("at"))[record[a]] + offset[a]
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id").take(pa.array(record[a])), "first": at, "end": at + b - a + LENGTH - 1})

    suffixes = documents.mapInArrow(candidates, "gram long, doc_id long, at long, end long, bytes binary")
    ordered = suffixes.repartitionByRange("gram").sortWithinPartitions("gram", "doc_id", "at")
    return ordered.mapInArrow(compare, "doc_id long, first long, end long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary: what is left of the text) and ``removed`` (spans of bytes) of every row.

    A byte goes if some ``LENGTH``-byte string over it also starts earlier: in a document with a smaller id, or before in
    the same one. Strings are judged on the input. Null texts are empty. Rows without an id keep all their text and are no
    one's earlier copy; rows that share an id are cut alike, at each place that is cut in any of them.
    """
    texts = documents.select("doc_id", "text")
    named = texts.filter("doc_id IS NOT NULL")
    grams = named.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    repeated = stored(grams.filter("n > 1"), "repeated_grams")
    spans = _spans(named, repeated).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            kept, removed, sizes = [], [], []
            for text, found in zip(translate(block.column("text"), None).to_pylist(), block.column("spans").to_pylist()):
                merged: list[list[int]] = []
                for first, end in sorted((s["first"], min(s["end"], len(text))) for s in found or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    elif first < end:
                        merged.append([first, end])
                edges = [0, *(edge for span in merged for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"first": a, "end": b} for a, b in merged])
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, kind)})

    return texts.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<first:long,end:long>>")
