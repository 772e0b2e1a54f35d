"""Splitting Arrow columns of text into words without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20

#: Byte tables: A-Z to a-z, and besides that every ASCII byte but letters and digits to a space.
LOWER = bytes(range(256)).lower()
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text, one row at least, to bound memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()


def translate(texts: pa.Array, table: bytes | None) -> pa.Array:
    """The texts with every byte replaced by ``table``; null becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    data = texts.buffers()[2]
    raw = data.slice(low, high - low).to_pybytes() if data is not None else b""
    raw = raw.translate(table) if table else raw
    ends = pa.py_buffer((offsets - low).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, ends, pa.py_buffer(raw)])


def split_words(texts: pa.Array, table: bytes | None = LOWER) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, as (starts, codes, words).

    The words of text ``i`` are ``words[codes[starts[i]:starts[i + 1]]]``; ``words`` is distinct, as binary.
    """
    plain = translate(texts, table)
    lists = pc.ascii_split_whitespace(plain.view(pa.large_string()))
    offsets = np.asarray(lists.offsets, np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    codes, words, starts = np.asarray(coded.indices), coded.dictionary, offsets - offsets[0]
    blank = words.index("").as_py()
    if blank >= 0:
        full = codes != blank
        starts = np.concatenate(([0], np.cumsum(full)))[starts]
        codes = codes[full]
    return starts, codes, words.view(pa.large_binary())


def with_row(documents: DataFrame, whole: bool) -> DataFrame:
    """``doc_id`` and ``text``, and if ``whole`` a struct ``row`` that carries all columns past an operator."""
    return documents.select("doc_id", "text", *([F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")] if whole else []))


def result_type(documents: DataFrame, fields: str) -> StructType:
    """``fields`` as a schema, with the ``row`` that :func:`with_row` added, if any."""
    found = StructType.fromDDL(fields)
    return found.add(documents.schema["row"]) if "row" in documents.columns else found


def result_batch(source: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``columns``, and the ``row`` of the source batch if it has one."""
    row = {"row": source.column("row")} if "row" in source.schema.names else {}
    return pa.RecordBatch.from_pydict(columns | row)
