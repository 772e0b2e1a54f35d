"""The bulk end-of-day feed: one bar per line, all text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.schema import BAR_FIELDS


def feed_lines(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Feed lines with ``bar_date`` named ``datetime`` like the quote responses' field.

    A redelivered file repeats its ``(file_id, line_no)`` rows exactly; with ``dedupe`` each is
    taken once.
    """
    lines = feed.select(
        "file_id",
        "run_at",
        "landed_at",
        "line_no",
        "symbol",
        F.col("bar_date").alias("datetime"),
        *BAR_FIELDS[1:],
    )
    return lines.dropDuplicates(["file_id", "line_no"]) if dedupe else lines
