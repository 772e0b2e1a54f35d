"""Token records: exact round trips, damaged files and places in the sequence."""

import os
import struct
import zlib
from uuid import uuid4

import pytest
from tokenizers import Tokenizer

from quoteflow import session
from quoteflow.llm import token_records as tr

TEXTS = [None, "", "  ", "Hello,  World!\nhello", "it's 42 <|endoftext|> x", "é é ́x   ΣΑΣ İ", "a\x1cb\x0bc", "very long " * 30000, "same", "same"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, name):
    path, file = f"{session.job_dir(spark, 'test')}", os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i * 7 % 10 - 3, t, "x") for i, t in enumerate(TEXTS)]
    index = tr.write_records(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3), path, file, 2)
    got = {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in tr.read_records(index, path).collect()}
    tokenizer, start, want = Tokenizer.from_file(file), 0, {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc_id] = (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert got == want


def test_single_documents_can_be_read_by_the_index(spark):
    path = session.job_dir(spark, "test")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = tr.write_records(spark.createDataFrame([(i, f"word {i}") for i in range(50)], "doc_id long, text string"), path, file, 2)
    one = tr.read_records(index.filter("doc_id = 31"), path).collect()
    assert [r["doc_id"] for r in one] == [31]


def test_damage_is_found():
    record = tr.frame(b"some content")
    assert tr.unframe(record) == b"some content"
    for at in range(len(record)):
        with pytest.raises(ValueError):
            tr.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])
    with pytest.raises(ValueError):
        tr.unframe(record[:-1])
    assert tr.masked(b"x") != zlib.crc32(b"x")


def test_empty_table(spark):
    path = session.job_dir(spark, "test")
    index = tr.write_records(spark.createDataFrame([], "doc_id long, text string"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert tr.read_records(index, path).count() == 0
