"""Extraction: landed responses or feed lines to keyed, stamped, deduplicated, enriched bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators import bars as B
from quoteflow.operators.conform import classify
from quoteflow.session import written
from quoteflow.sources.companies import check_watchlist, read_companies, watched_companies
from quoteflow.sources.feed import feed_lines
from quoteflow.sources.payloads import flatten_payloads, parse_payloads

# Up to this many watched companies the enrichment join broadcasts them (four short text
# columns, well under the broadcast memory budget); beyond it the join shuffles on symbol.
BROADCAST_COMPANIES = 500_000


def payload_bars(payloads: DataFrame) -> DataFrame:
    """Raw bars of all usable responses, copies of a response included."""
    return flatten_payloads(parse_payloads(payloads), dedupe=False)


def feed_bars(feed: DataFrame) -> DataFrame:
    """Raw feed lines, redelivered copies included."""
    return feed_lines(feed, dedupe=False)


def watched_dimension(master: DataFrame, watchlist: DataFrame) -> tuple[DataFrame, int | None]:
    """Watched company attributes, after checking every watched symbol has exactly one row.

    Returns the dimension and its row count when small enough to broadcast (else None).
    """
    n = check_watchlist(master, watchlist)
    dim = watched_companies(read_companies(master), watchlist)
    return dim, (n if n <= BROADCAST_COMPANIES else None)


def payload_survivors(payloads: DataFrame) -> DataFrame:
    """The surviving bar of every run, symbol and date of the quote responses."""
    return B.survivors(payload_bars(payloads), B.PAYLOAD_ORDER)


def payload_closes(payloads: DataFrame) -> DataFrame:
    """What band checks read of :func:`payload_survivors`, written once, since they read it several times."""
    return written(payload_survivors(payloads).select("run_at", "symbol", "datetime", "close"), "payload_closes")


def feed_survivors(feed: DataFrame) -> DataFrame:
    """The surviving line of every run, symbol and date of the bulk feed."""
    return B.survivors(feed_bars(feed), B.FEED_ORDER)


def payload_batch(payloads: DataFrame, master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every run's batch of the quote responses: survivors, keyed, stamped and enriched."""
    dim, rows = watched_dimension(master, watchlist)
    return B.keyed(B.enrich(payload_survivors(payloads), dim, rows))


def feed_batch(feed: DataFrame, master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every run's batch of the bulk feed: survivors, keyed, stamped and enriched."""
    dim, rows = watched_dimension(master, watchlist)
    return B.keyed(B.enrich(feed_survivors(feed), dim, rows))


def classified_bars(resolved: DataFrame, dim: DataFrame, dim_rows: int | None) -> DataFrame:
    """Every distinct bar of every run with its typed columns and its reject reason.

    ``reason`` is null for rows that load, ``duplicate_key`` for distinct bars set aside by an
    earlier bar of the same symbol and date, else the first failing type check.
    """
    enriched = B.keyed(B.enrich(resolved, dim, dim_rows))
    c = classify(enriched)
    reason = F.when(F.col("key_rank") > 1, F.lit("duplicate_key")).otherwise(F.col("reason"))
    return c.withColumn("reason", reason)


def resolved_payload_bars(payloads: DataFrame) -> DataFrame:
    return B.resolve_bars(payload_bars(payloads), B.PAYLOAD_ORDER, B.PAYLOAD_COPY)


def classified_payload_bars(payloads: DataFrame, master: DataFrame, watchlist: DataFrame) -> DataFrame:
    dim, rows = watched_dimension(master, watchlist)
    return classified_bars(B.resolve_bars(payload_bars(payloads), B.PAYLOAD_ORDER), dim, rows)


def classified_feed_bars(feed: DataFrame, master: DataFrame, watchlist: DataFrame) -> DataFrame:
    dim, rows = watched_dimension(master, watchlist)
    return classified_bars(B.resolve_bars(feed_bars(feed), B.FEED_ORDER), dim, rows)


def newest_run(df: DataFrame, column: str = "run_at") -> DataFrame:
    """Rows of the greatest ``column`` value; the filter is a literal, so it reaches the scan."""
    top = df.agg(F.max(column)).collect()[0][0]
    return df.where(F.col(column) == F.lit(top)) if top is not None else df.limit(0)
