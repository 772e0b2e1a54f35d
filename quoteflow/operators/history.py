"""Reports over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_close_per_symbol(history: DataFrame) -> DataFrame:
    """Per symbol, the newest dated row; ties go to the newest load, then the smallest key.

    A row_number filter of 1 lets Spark keep only each partition's best row per symbol before
    the shuffle, so the exchange carries one row per symbol and task.
    """
    dated = history.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    w = Window.partitionBy("symbol").orderBy(
        F.col("trade_date").desc(), F.col("extracted_at").desc_nulls_last(), F.col("quote_key")
    )
    return (
        dated.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select("symbol", "trade_date", "close", "volume", "extracted_at")
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Calendar days strictly inside a symbol's stored span on which it has no row.

    The calendar (distinct stored days over all symbols, one row per trading day) is numbered
    once; each symbol's consecutive stored days are compared by calendar number, and only the
    holes between them are expanded, so work is proportional to the gaps themselves.
    """
    dated = history.where(F.col("trade_date").isNotNull())
    calendar = dated.select("trade_date").distinct().withColumn(
        "__idx", F.row_number().over(Window.orderBy("trade_date"))
    )
    named = dated.where(F.col("symbol").isNotNull()).select("symbol", "trade_date").distinct()
    days = named.join(calendar, "trade_date")
    nxt = F.lead("__idx").over(Window.partitionBy("symbol").orderBy("__idx"))
    holes = days.withColumn("__next", nxt).where(F.col("__next") - F.col("__idx") > 1)
    missing = holes.select(
        "symbol", F.explode(F.sequence(F.col("__idx") + 1, F.col("__next") - 1)).alias("__idx")
    )
    return missing.join(calendar, "__idx").select("symbol", "trade_date")
