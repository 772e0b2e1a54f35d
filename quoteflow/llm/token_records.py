"""Writing tokenized documents as framed binary records, with an index for reading them in any order.

A file is a sequence of records. Each has an 8-byte length, the length's masked checksum, that many bytes
of content and the content's masked checksum (4 bytes each, all little-endian). The content is the document's id
(8 bytes) and its token ids, 2 bytes each if the vocabulary allows it, else 4. Checksums are CRC-32, rotated right
by 15 bits and shifted by a constant, so that checksums of data that holds checksums stay useful.

The index is a Parquet table with one row per document: ``doc_id``, ``file``, ``at`` (the record's first byte),
``size``, ``n_tokens``, ``before`` (ids earlier in the file) and ``width``. Files are named for the attempt that wrote them;
those of lost attempts are in no index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import shared_files
from quoteflow.llm.words import split_words, text_blocks

INDEX = "doc_id long, file string, at long, size long, n_tokens long, before long, width int"
#: Words whose ids a worker remembers before it forgets those not seen lately.
KNOWN_WORDS = 500_000
#: Stands in records for a missing document id.
NO_ID = -(1 << 63)


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def unframe(record: bytes) -> bytes:
    """The content of one record; raises ValueError if it was damaged."""
    length, check = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if check != masked(record[:8]) or length != len(data) or masked(data) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record")
    return data


@lru_cache(maxsize=1)  # a worker's later tasks go on with the words it knows
def encoder(tokenizer_file: str) -> tuple[int, Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]]:
    """Vocabulary size, and a function from texts to (ends, ids): the ids of text ``i`` end at ``ends[i]``.

    If the tokenizer drops white space, texts are encoded word by word and known words are looked up.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    one, two, both, upper = encode(["a", "b", " a\n b ", "A"])
    known: dict[bytes, bytes] = {}

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = encode([t or "" for t in texts.to_pylist()])
        return np.cumsum([len(ids) for ids in found]), np.fromiter((i for ids in found for i in ids), np.uint32)

    def learn(words: list[bytes]) -> None:
        """Encode new words as one text, which costs half as much, and cut its ids where words start."""
        texts = [w.decode() for w in words]
        found = tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        firsts = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(ids))
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cuts = (4 * np.searchsorted(firsts, starts)).tolist()
        data = ids.tobytes()
        known.update((word, data[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, codes, words = split_words(texts, None)
        words = words.to_pylist()
        if upper == one:  # but for the names of special tokens, which keep their case
            words = [w if b"<" in w else w.lower() for w in words]
        if len(known) > KNOWN_WORDS:
            recent = {w: known[w] for w in words if w in known}
            known.clear()
            known.update(recent)
        new = [w for w in dict.fromkeys(words) if w not in known]
        for i in range(0, len(new), 10_000):
            learn(new[i : i + 10_000])
        ids = [known[w] for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts = np.cumsum(sizes) - sizes
        ends = np.cumsum(sizes[codes])
        take = np.repeat((firsts[codes] - ends + sizes[codes]).astype(np.int32), sizes[codes])
        take += np.arange(len(take), dtype=np.int32)
        return np.concatenate(([0], ends))[starts[1:]], np.frombuffer(b"".join(ids), "<u4")[take]

    return tokenizer.get_vocab_size(), by_word if both == one + two else whole


def write_records(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize all texts, write them below ``path`` in ascending ``doc_id`` order and return the index.

    ``end_id`` closes every document; a null or empty text has that id alone. Repeated rows are written as often as
    they occur. No documents give an empty index. ``path`` is a folder that all executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, encode = encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(size - 1, end_id) < 1 << 16 else "<u4")
        files, folder = shared_files(path)
        at, before, name, out = 0, 0, f"{uuid.uuid4().hex}.rec", None
        try:
            for block in text_blocks(batches):
                if out is None:
                    files.create_dir(folder)
                    out = files.open_output_stream(f"{folder}/{name}")
                ends, ids = encode(block.column("text"))
                ids, rows, first = ids.astype(kind), [], 0
                for doc_id, end in zip(block.column("doc_id").to_pylist(), ends.tolist()):
                    record = frame(b"".join((struct.pack("<q", NO_ID if doc_id is None else doc_id), ids[first:end].tobytes(), kind.type(end_id).tobytes())))
                    out.write(record)
                    rows.append((doc_id, name, at, len(record), end - first + 1, before, kind.itemsize))
                    at, before, first = at + len(record), before + end - first + 1, end
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), *[pa.int64()] * 4, pa.int32()))], ["doc_id", "file", "at", "size", "n_tokens", "before", "width"])
        finally:
            if out is not None:
                out.close()

    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index that :func:`write_records` left below ``path``, with ``start``: the ids of all documents before each."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("first"), F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    return index.join(bases, "file").withColumn("start", F.col("base") + F.col("before")).drop("base")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (binary, 4 bytes per id, little-endian) of the indexed documents, checked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = shared_files(path)
        name, source = None, None
        for batch in batches:
            ids, doc_ids, starts, held = [], [], [], 0
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "file", "at", "size", "width"))):
                if row[2] != name:
                    name = row[2]
                    source = files.open_input_file(f"{folder}/{name}")
                source.seek(row[3])
                data = unframe(source.read(row[4]))
                if struct.unpack_from("<q", data)[0] != (NO_ID if row[0] is None else row[0]):
                    raise ValueError(f"the record at {row[3]} of {name} is of another document")
                ids.append(np.frombuffer(data, f"<u{row[5]}", offset=8).astype("<u4").tobytes())
                doc_ids.append(row[0])
                starts.append(row[1])
                held += len(ids[-1])
                if held > 8 << 20:
                    yield _read_batch(doc_ids, starts, ids)
                    ids, doc_ids, starts, held = [], [], [], 0
            if ids:
                yield _read_batch(doc_ids, starts, ids)

    wanted = index.select("doc_id", "start", "file", "at", "size", "width")
    return wanted.mapInArrow(read, "doc_id long, start long, ids binary")


def _read_batch(doc_ids: list[int], starts: list[int], ids: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
