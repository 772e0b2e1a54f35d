"""Telling the language of a text by how well samples of each language help to compress it.

For each language a zstandard dictionary of raw sample text is kept. The lower-case letters of a text are
compressed with each; punctuation and digits are left out, since habits such as "!!" are of no language. The language whose dictionary gives the smallest result wins. The score is the share of bytes saved
against the second best, so a low score means that two languages fit about equally well.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import result_batch, result_type, with_row

UNDETERMINED = "und"
#: Many short snippets: a passage that documents of several languages quote then weighs little.
SAMPLE_TEXTS = 1000
SAMPLE_CHARS = 100
LEVEL = 5
#: Bytes compressed at a time. Further into a text its own words help more than the samples, and all languages fit alike.
PIECE = 1 << 13
#: Two languages that fit this closely leave a text undecided.
MIN_MARGIN = 0.002
#: ASCII bytes other than letters become spaces, letters lower case.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def letters(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def learn_samples(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text for each value of ``lang``: a snippet of about ``texts`` texts each, chosen by a hash of ``doc_id``.

    So is the place of the snippet, since many texts may open with the same lines. That bounds what the driver gathers, however many documents there are. Rows without text or language are not used.
    """
    usable = labelled.filter("lang IS NOT NULL AND length(text) > 0")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    rates = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    snippet = F.substring("text", start.cast("int"), F.lit(chars)).alias("text")
    rows = usable.filter(drawn < rates[F.col("lang")]).select("lang", "doc_id", snippet).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: letters(" ".join(found)) for lang, found in samples.items()}


def identify(documents: DataFrame, samples: dict[str, bytes], whole: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``documents``; if ``whole``, ``row`` with all of it.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there are no samples.
    With a single language the score is 1. Ties go to the first language by name, with score 0.
    """
    names = sorted(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packers = []
        for name in names:
            words = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))
        for batch in batches:
            text = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_pylist()
            langs, scores = [], []
            for has_letter, value in zip(lettered, text):
                if not has_letter or not packers:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                data = letters(value.as_py())
                pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
                (best, lang), *others = sorted((sum(len(packer.compress(piece)) for piece in pieces), name) for packer, name in zip(packers, names))
                langs.append(lang)
                scores.append(1 - best / others[0][0] if others else 1.0)
            yield result_batch(batch, {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    rows = with_row(documents, whole)
    return rows.mapInArrow(predict, result_type(rows, "doc_id long, lang_pred string, score double"))


def confident(documents: DataFrame, samples: dict[str, bytes], margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``documents`` whose language is told by at least ``margin``, with their columns as they were."""
    return identify(documents, samples, whole=True).filter(F.col("score") >= margin).select("row.*")
