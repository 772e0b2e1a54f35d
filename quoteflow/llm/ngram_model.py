"""Scoring texts by a word-pair model kept as a compact trie in shared files.

The first level holds all words of the training texts (as 64-bit hashes, sorted) with their counts; the second, for
each word, all words seen after it. Where a word's successors begin is a rising sequence, kept in Elias-Fano form: the
low bits of each number packed, the high bits as distances in unary. Shares of successors are quantised to 256 steps of
their logarithm. Both levels are cut into shards of bounded size, which tasks map into memory, so that they read only the
parts that their texts touch.

The first level is cut by word hash. For the second, the words of a shard lie on a line, each with a stretch as long as its
count, and its successors are spread over that stretch by their hash. The line is cut at even distances, so no shard
gets more pairs than others, and those of a very frequent word lie in several.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import map_arrays, save_arrays, stored
from quoteflow.llm.words import split_words, text_blocks

#: Words a shard holds, about.
SHARD_WORDS = 1 << 20
#: Bits of a word's number that give its place in its shard; the rest name the shard.
PLACES = 24
#: Occurrences of words whose successors a shard of the second level holds.
SHARD_PAIRS = 1 << 22
#: Taken off the count of each pair, for words not seen after the first, where the pairs are too few to tell how much.
DISCOUNT = 0.5
#: Stands for the end of a text, and for what comes before its first word.
END = b"\n"
STEP = 8 / 255  # quantised shares reach down to 10 ** -8


class EliasFano:
    """A rising sequence of ``n`` numbers in about ``2 + log2(top / n)`` bits each."""

    @staticmethod
    def pack(values: np.ndarray) -> dict[str, np.ndarray]:
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low) & 1).astype(np.uint8)
        high = np.zeros((top >> low) + n + 1, np.uint8)
        high[(values >> low) + np.arange(n)] = 1
        high = np.packbits(high, bitorder="little")
        high = np.concatenate((high, np.zeros(-len(high) % 8, np.uint8)))
        sums = np.cumsum(np.bitwise_count(high.view("<u8")), dtype=np.int64)
        return {"low": np.append(np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)), "high": high, "sums": sums, "width": np.array([low])}

    def __init__(self, parts: dict[str, np.ndarray]):
        self.low, self.high, self.sums, self.width = parts["low"], parts["high"].view("<u8"), parts["sums"], int(parts["width"][0])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.sums, places, side="right")
        bits = np.unpackbits(self.high[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        nth = places - np.where(word > 0, self.sums[word - 1], 0)
        one = (np.cumsum(bits, axis=1, dtype=np.uint8) == nth[:, None] + 1).argmax(axis=1)
        at = places * self.width
        eight = self.low[(at >> 3)[:, None] + np.arange(8)].view("<u8").ravel() if len(at) else np.empty(0, "<u8")
        low = (eight >> (at & 7).astype(np.uint64)).astype(np.int64) & ((1 << self.width) - 1)
        return (word * 64 + one - places) << self.width | low


class Model(NamedTuple):
    """Where the trie lies: files of both levels by shard (none if empty), and the totals of the training texts."""

    path: str
    bits: int
    words: dict[int, str]
    pairs: dict[int, str]
    room: int
    tokens: int
    distinct: int


def hash_words(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, codes, hashes) with an end after each text; text ``i`` has codes ``starts[i]`` to ``starts[i + 1]``.

    Hashes are sorted, so pairs of codes are in the order of the trie.
    """
    starts, codes, words = split_words(texts)
    hashes = np.append(hash_words(words), hash_words(pa.array([END])))
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return starts + np.arange(len(starts)), rank[np.insert(codes.astype(np.int64), starts[1:], len(words))], hashes[order]


def _pairs(codes: np.ndarray, n: int) -> np.ndarray:
    """Each word with the one before it, as one number; the first follows an end, which is also the last."""
    return np.append(codes[-1:], codes[:-1]) * n + codes


@lru_cache(maxsize=4096)
def shard_arrays(path: str, name: str) -> dict[str, np.ndarray]:
    return map_arrays(path, name)


def by_shard(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    return grouped((hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64))


def grouped(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places where it stands."""
    order = np.argsort(shards, kind="stable")
    edges = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        yield int(shards[order[a]]), order[a:b]


def look_up(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number (-1: not in the training texts) and how often it occurs in them."""
    ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
    for shard, rows in by_shard(hashes, model.bits):
        if shard in model.words:
            level = shard_arrays(model.path, model.words[shard])
            place = np.minimum(np.searchsorted(level["words"], hashes[rows]), len(level["words"]) - 1)
            known = level["words"][place] == hashes[rows]
            ids[rows[known]] = shard << PLACES | place[known]
            counts[rows[known]] = level["line"][place[known] + 1] - level["line"][place[known]]
    return ids, counts


def stretches(model: Model, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of known words begin on the lines of their shards, and how long they are."""
    begins, sizes = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    for shard, rows in grouped(ids >> PLACES):
        line, place = shard_arrays(model.path, model.words[shard])["line"], ids[rows] & ((1 << PLACES) - 1)
        begins[rows], sizes[rows] = line[place], line[place + 1] - line[place]
    return begins, sizes


def pair_shards(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, after: np.ndarray, room: int) -> np.ndarray:
    """The shards of the second level that hold words with the :func:`short` hashes ``after`` as successors of ``ids``."""
    return ids >> PLACES << PLACES | (begins + (sizes * (after / 2.0**32)).astype(np.int64)) // room


def successors_of(model: Model, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of a word's number and a :func:`short` hash: the share of the second after the first, and what that leaves."""
    share, rest, known = np.zeros(len(before)), np.ones(len(before)), np.flatnonzero(before >= 0)
    contexts, where = np.unique(before[known], return_inverse=True)
    begins, sizes = stretches(model, contexts)
    # what all successors of a word take is the sum over the shards that its stretch touches
    first = begins // model.room
    touched = (begins + sizes - 1) // model.room - first + 1
    context = np.repeat(np.arange(len(contexts)), touched)
    piece = np.arange(len(context)) + np.repeat(first - np.cumsum(touched) + touched, touched)
    taken = np.zeros(len(contexts))
    for shard, rows in grouped(contexts[context] >> PLACES << PLACES | piece):
        if shard in model.pairs:
            level = shard_arrays(model.path, model.pairs[shard])
            taken[context[rows]] += level["taken"][(contexts[context[rows]] & ((1 << PLACES) - 1)) - level["first"][0]]
    # what the quantised shares leave over goes to all words by their own frequency
    rest[known] = np.maximum(1 - taken, 1e-6)[where]
    for shard, rows in grouped(pair_shards(before[known], begins[where], sizes[where], after[known], model.room)):
        if shard not in model.pairs:
            continue
        level, rows = shard_arrays(model.path, model.pairs[shard]), known[rows]
        place, wanted = (before[rows] & ((1 << PLACES) - 1)) - level["first"][0], after[rows]
        asked, which = np.unique(place, return_inverse=True)
        pointers = EliasFano(level)
        low, end = pointers[asked][which], pointers[asked + 1][which]
        high, last = end.copy(), len(level["next"]) - 1
        while (low < high).any():  # all successor ranges are halved together
            middle = (low + high) // 2
            less = (level["next"][np.minimum(middle, last)] < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
        at = np.minimum(low, last)
        found = (low < end) & (level["next"][at] == wanted)
        share[rows] = np.where(found, 10.0 ** (-STEP * level["shares"][at]), 0)
    return share, rest


def short(hashes: np.ndarray) -> np.ndarray:
    """32 bits that tell a word from the others after the same word."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def top_bits(column: str, bits: int) -> Column:
    return F.shiftrightunsigned(column, 64 - bits) if bits else F.lit(0)


def write_shards(rows: DataFrame, shard: Column, shards: int, path: str, build) -> dict[int, str]:
    """Gather the rows of each of about ``shards`` shards, let ``build`` make arrays of its number and columns, and save them; the files by shard."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            shard = held[0].column("shard")[0].as_py()
            columns = {c: np.concatenate([np.asarray(b.column(c)) for b in held]) for c in held[0].schema.names}
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), "file": [save_arrays(path, build(shard, columns))]})

        for batch in batches:
            shards = np.asarray(batch.column("shard"))
            edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                if held and held[0].column("shard")[0].as_py() != shards[a]:
                    yield done()
                    held.clear()
                held.append(batch.slice(a, b - a))
        if held:
            yield done()

    files = rows.withColumn("shard", shard.cast("long")).repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(write, "shard long, file string")
    return {row["shard"]: row["file"] for row in files.collect()}


def _word_level(shard: int, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    words = columns["word"].view(np.uint64)
    order = np.argsort(words)
    return {"words": words[order], "line": np.append(0, np.cumsum(columns["n"][order]))}


def _pack(before: np.ndarray, after: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted pairs and their counts in 12 bytes each, most of them zeros."""
    return np.concatenate((np.diff(before, prepend=0).astype("<u4"), after.astype("<u4"), n.astype("<u4"))).tobytes()


def _pair_level(line: np.ndarray, begin: int, end: int, packed: np.ndarray) -> dict[str, np.ndarray]:
    """The pairs whose successors lie between two places of a line, merged from what :func:`_pack` made of several blocks.

    ``rare`` tells how many were seen one, two, three and four times.
    """
    first, last = np.searchsorted(line, begin, side="right") - 1, np.searchsorted(line[:-1], end)
    blocks = [np.frombuffer(b, "<u4").reshape(3, -1) for b in packed]
    pairs = np.concatenate([np.cumsum(b[0], dtype=np.int64) - first << 32 | b[1] for b in blocks])
    order = np.argsort(pairs, kind="stable")
    pairs, n = pairs[order], np.concatenate([b[2] for b in blocks])[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs, n = pairs[new], np.add.reduceat(n, new, dtype=np.int64)
    return {"first": np.array([first]), "last": np.array([last]), "pairs": pairs, "n": n, "rare": np.bincount(np.minimum(n, 5), minlength=6)[1:5]}


def estimate_discounts(rare: np.ndarray) -> np.ndarray:
    """What to take off the counts 1, 2, and 3 or more, from how many pairs were seen one to four times (Kneser and Ney).

    :data:`DISCOUNT` for all where a number is missing or the estimate is not between 0 and the count.
    """
    if (rare[:3] > 0).all():
        part = rare[0] / (rare[0] + 2 * rare[1])
        found = np.array([k - (k + 1) * part * rare[k] / rare[k - 1] for k in (1, 2, 3)])
        if (found > 0).all():
            return found
    return np.full(3, DISCOUNT)


def _shares(line: np.ndarray, counted: dict[str, np.ndarray], discounts: np.ndarray) -> dict[str, np.ndarray]:
    """The successors of :func:`_pair_level` with their quantised shares."""
    first, last, pairs, n = int(counted["first"][0]), int(counted["last"][0]), counted["pairs"], counted["n"]
    before = pairs >> 32
    left = n - discounts[np.minimum(n, 3) - 1]
    steps = np.clip(np.ceil(-np.log10(left / np.diff(line[first : last + 1])[before]) / STEP), 0, 255).astype(np.uint8)
    taken = np.bincount(before, 10.0 ** (-STEP * steps), last - first).astype(np.float32)
    pointers = np.searchsorted(before, np.arange(last - first + 1))
    return {"first": np.array([first]), "next": pairs.astype(np.uint32), "shares": steps, "taken": taken} | EliasFano.pack(pointers)


def learn(documents: DataFrame, path: str) -> Model:
    """Count the words and word pairs of all ``documents`` and write the trie below ``path``, a shared folder.

    A null or empty text counts as one end. Equal hashes of different words would be counted together, which is to
    be expected once in 10 ** 19 pairs of words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, codes, hashes = _tokens(block.column("text"))
            yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "n": np.bincount(codes, minlength=len(hashes))})

    texts = documents.select("text")
    words = stored(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0"), "ngram_words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = max(0, distinct // SHARD_WORDS).bit_length()
    room = SHARD_PAIRS
    first = Model(path, bits, write_shards(words, top_bits("word", bits), 1 << bits, path, _word_level), {}, room, tokens, distinct)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, codes, hashes = _tokens(block.column("text"))
            ids, _ = look_up(first, hashes)
            begins, sizes = stretches(first, ids)
            pairs, n = np.unique(_pairs(codes, len(hashes)), return_counts=True)
            a, after = pairs // len(hashes), short(hashes[pairs % len(hashes)])
            before, found = ids[a] & ((1 << PLACES) - 1), [*grouped(pair_shards(ids[a], begins[a], sizes[a], after, room))]
            packed = [_pack(before[rows], after[rows], n[rows]) for _, rows in found]
            yield pa.RecordBatch.from_pydict({"part": pa.array([shard for shard, _ in found], pa.int64()), "pairs": pa.array(packed, pa.binary())})

    def build(shard: int, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        piece = shard & ((1 << PLACES) - 1)
        return _pair_level(shard_arrays(path, first.words[shard >> PLACES])["line"], piece * room, (piece + 1) * room, columns["pairs"])

    about = tokens // room + (1 << bits)
    counted = write_shards(texts.mapInArrow(count_pairs, "part long, pairs binary"), F.col("part"), about, path, build)
    files = documents.sparkSession.createDataFrame([*counted.items()], "shard long, file string").repartition(max(len(counted), 1))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                yield pa.RecordBatch.from_pydict({"seen": np.arange(4), "pairs": map_arrays(path, file)["rare"]})

    sums = {row["seen"]: row["pairs"] for row in files.mapInArrow(rare, "seen long, pairs long").groupBy("seen").agg(F.sum("pairs").alias("pairs")).collect()}
    discounts = estimate_discounts(np.array([sums.get(i, 0) for i in range(4)]))

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, file in zip(batch.column("shard").to_pylist(), batch.column("file").to_pylist()):
                line = shard_arrays(path, first.words[shard >> PLACES])["line"]
                yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [save_arrays(path, _shares(line, map_arrays(path, file), discounts))]})

    return first._replace(pairs={row["shard"]: row["file"] for row in files.mapInArrow(smooth, "shard long, file string").collect()})


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Base-10 logarithms of how likely each text is: by word frequencies (``base_score``) and by the model (``score``).

    Also ``n_tokens`` (words and one end), ``n_known`` (those seen in training) and ``train_tokens``. Null texts are scored like
    empty ones, repeated rows alike.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            starts, codes, hashes = _tokens(block.column("text"))
            ids, counts = look_up(model, hashes)
            single = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
            pairs, where = np.unique(_pairs(codes, len(hashes)), return_inverse=True)
            a, b = pairs // len(hashes), pairs % len(hashes)
            share, rest = successors_of(model, ids[a], short(hashes[b]))
            sums = lambda values: np.add.reduceat(values, starts[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"),
                "n_tokens": np.diff(starts),
                "n_known": sums((counts > 0).astype(np.int64)[codes]),
                "train_tokens": np.full(block.num_rows, model.tokens, np.int64),
                "base_score": sums(np.log10(single)[codes]),
                "score": sums(np.log10(share + rest * single[b])[where]),
            })

    fields = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(work, fields)
