"""Bar resolution within a run: exact-repeat removal, first bar per key, enrichment.

A run is one ``run_at``. Within a run, bars equal in symbol and all six text fields (null equal to
null) count once, keeping the first in arrival order; then per symbol and date text only the first
of the remaining bars survives. Both steps share one window after one shuffle by (run, symbol, date).
Such a key holds the few bars of one day, however large a run is or however many days a symbol has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.text import quote_key
from quoteflow.schema import BAR_FIELDS

RUN_KEY = ("run_at", "symbol", "datetime")

# Arrival order of the two sources' bars, and copy identity of those of responses.
PAYLOAD_ORDER = ("chunk", "payload_id", "bar_pos")
PAYLOAD_COPY = ("payload_id", "bar_pos")
FEED_ORDER = ("file_id", "line_no")


def resolve_bars(
    raw: DataFrame, order: Sequence[str], copy_key: Sequence[str] | None = None
) -> DataFrame:
    """Distinct bars of each run with their first position and key rank.

    ``raw`` holds ``run_at``, ``symbol``, the six text fields and the ``order`` columns; rows equal
    in ``copy_key`` (with run, symbol and date) are redelivered copies and count once. Returns one
    row per run and distinct (symbol, fields) combination with the ``order`` columns of its first
    arrival, ``copies`` (bars sharing the combination), ``key_rank`` (1 for the bar that survives
    for its symbol and date, 2 for the others) and ``dropped`` (other distinct bars of that key).
    Only ``copies`` depends on redelivered copies, so without a ``copy_key`` it is left out and they need no removal.
    """
    place, bar, day = F.struct(*order), F.struct(*BAR_FIELDS[1:]), Window.partitionBy(*RUN_KEY)
    # repeats of a bar are neighbours in this order, and one window serves both marks
    sorted_day = day.orderBy(*BAR_FIELDS[1:], *order)
    whole_day = sorted_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (raw.dropDuplicates([*RUN_KEY, *copy_key]) if copy_key else raw).repartition(*RUN_KEY)
    copies = {"copies": F.count(F.lit(1)).over(Window.partitionBy(*RUN_KEY, *BAR_FIELDS[1:])).cast("int")} if copy_key else {}
    marks = {"__again": F.lag(bar).over(sorted_day).eqNullSafe(bar), "__key_first": F.min(place).over(whole_day)}
    firsts = rows.withColumns(marks | copies).where("NOT __again")
    ranked = firsts.withColumn("dropped", (F.count(F.lit(1)).over(day) - 1).cast("int"))
    rank = F.when(place == F.col("__key_first"), 1).otherwise(2).alias("key_rank")
    return ranked.select("run_at", "symbol", *BAR_FIELDS, *order, *copies, rank, "dropped")


def survivors(raw: DataFrame, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The bar that survives per run, symbol and date text: the first to arrive.

    Removing exact repeats first cannot change which bar arrives first, so the survivor is the
    earliest bar of its (run, symbol, date) group. Redelivered copies are identical and need no removal here.
    """
    nth = F.row_number().over(Window.partitionBy(*RUN_KEY).orderBy(*order))
    firsts = raw.repartition(*RUN_KEY).withColumn("__nth", nth).where("__nth = 1")
    return firsts.select(*RUN_KEY, *BAR_FIELDS[1:], *order, *carry)


def enrich(bars: DataFrame, watched: DataFrame, broadcast_rows: int | None) -> DataFrame:
    """Left-join company attributes by exact symbol; unknown symbols keep null attributes.

    ``watched`` must hold at most one row per symbol (checked by the caller). It is broadcast when
    ``broadcast_rows`` (its measured row count) is known to be small, else joined by shuffle.
    """
    dim = watched.select("symbol", "company", "sector", "industry")
    if broadcast_rows is not None:
        dim = F.broadcast(dim)
    return bars.join(dim, "symbol", "left")


def keyed(bars: DataFrame) -> DataFrame:
    """Add ``quote_key`` (symbol then date text) and ``extracted_at`` (the run time)."""
    return bars.withColumn("quote_key", quote_key(F.col("symbol"), F.col("datetime"))).withColumn(
        "extracted_at", F.col("run_at")
    )


def newest_first(batch: DataFrame) -> DataFrame:
    """Number one run's batch by date text descending, then symbol ascending; null dates last.

    Positions are computed without a global sort into one task: rows are counted per date text
    (a small table with one row per distinct date), running totals give each date's offset, and
    a window per date numbers its symbols.
    """
    per_date = batch.groupBy("datetime").agg(F.count(F.lit(1)).alias("__n"))
    order = Window.orderBy(F.col("datetime").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_date.withColumn("__offset", F.coalesce(F.sum("__n").over(order), F.lit(0)))
    within = Window.partitionBy("datetime").orderBy("symbol")
    numbered = batch.withColumn("__pos", F.row_number().over(within))
    joined = numbered.join(offsets.select("datetime", "__offset"), numbered["datetime"].eqNullSafe(offsets["datetime"]))
    return joined.select(
        (F.col("__offset") + F.col("__pos")).cast("int").alias("row_pos"),
        "symbol",
        numbered["datetime"],
        "close",
        "quote_key",
    )


def tag_source(df: DataFrame, source: str, unit: str, position: str) -> DataFrame:
    """Raw bars in the common layout of both sources, tagged with where they came from."""
    return df.select(
        F.lit(source).alias("source"),
        F.col(unit).cast("bigint").alias("unit_id"),
        "symbol",
        F.col(position).cast("int").alias("position"),
        "run_at",
        *BAR_FIELDS,
    )


def combine_sources(payload_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Union of flattened responses and feed lines, aligned by column name."""
    return tag_source(payload_bars, "payload", "payload_id", "bar_pos").unionByName(
        tag_source(feed_bars, "feed", "file_id", "line_no"), allowMissingColumns=True
    )


def last_n(rows: DataFrame, n: int, by: str = "symbol", date: str = "trade_date",
           tiebreak: Column | None = None) -> DataFrame:
    """Rows among the ``n`` newest dates of each ``by`` group, with ``rank`` 1 for the newest.

    The row_number filter lets Spark apply a per-partition group limit before the shuffle.
    """
    tb = tiebreak if tiebreak is not None else F.col("quote_key")
    w = Window.partitionBy(by).orderBy(F.col(date).desc(), tb)
    return (
        rows.where(F.col(by).isNotNull() & F.col(date).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )
