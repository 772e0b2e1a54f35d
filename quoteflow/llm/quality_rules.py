"""Rule-based text quality: counts of each text and a table of limits, as one native projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for with as on be by this are from at or an not have but "
    "le la les de des du et est que dans pour pas sur une un au qui il elle "
    "der die das und ist von mit zu den ein eine nicht auf im des dem sich es "
    "el los las y en que por con para una del se no su al lo"
).split()


class Limit(NamedTuple):
    """A text passes if the measure ``name`` lies between ``low`` and ``high``, both included."""

    name: str
    low: float | None
    high: float | None


#: Measures are ratios, so that long and short texts meet the same limits.
LIMITS = (
    Limit("mean_word_length", 2.0, 12.0),
    Limit("symbols_per_word", None, 0.1),
    Limit("stop_word_share", 0.03, None),
    Limit("repeated_line_share", None, 0.4),
)


def compile_limits(limits: tuple[Limit, ...]) -> Column:
    """The table of limits as one boolean expression."""
    passed = F.lit(True)
    for limit in limits:
        if limit.low is not None:
            passed &= F.col(limit.name) >= F.lit(limit.low)
        if limit.high is not None:
            passed &= F.col(limit.name) <= F.lit(limit.high)
    return passed


def _covered(positions: str, width: int) -> Column:
    """How many words windows of ``width`` words cover that start at the ascending ``positions``."""
    following = F.slice(F.col(positions), F.lit(2), F.greatest(F.size(positions), F.lit(1)))
    steps = F.zip_with(F.col(positions), following, lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def judge_quality(documents: DataFrame, limits: tuple[Limit, ...] = LIMITS, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts, measures and verdict of every text, one row for each row of ``documents``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those with more than
    ``max_repeat_percent`` of their words in three-word windows that occur twice or more; ``kept`` asks for
    all limits besides. A null text counts as one without words. Repeated rows are judged alike.
    """
    words = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
        F.filter(F.split("text", SPACE), lambda word: word != "").alias("words"),
    )
    # windows sorted by hash: equal ones are neighbours, each with its place in the text
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    counted = words.select(
        "doc_id",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 3, F.sort_array(hashed)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")).alias("windows"),
    )
    twice = F.filter("windows", lambda w, j: F.coalesce(w["h"] == F.get("windows", j + 1)["h"], F.lit(False)) | F.coalesce((j > 0) & (w["h"] == F.get("windows", F.greatest(j - 1, F.lit(0)))["h"]), F.lit(False)))
    repeats = counted.withColumn("repeated", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("windows")
    measured = repeats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        _covered("repeated", 3).cast("long").alias("n_repeat_words"),
        *(F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0)).alias(name) for name, a, b in (
            ("mean_word_length", "word_chars", "n_words"),
            ("symbols_per_word", "n_symbols", "n_words"),
            ("stop_word_share", "n_stop_words", "n_words"),
            ("repeated_line_share", "n_dup_lines", "n_lines"),
        )),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_limits(limits))
