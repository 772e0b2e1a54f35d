"""Extraction jobs over the quote responses and the bulk feed.

Each job takes (spark, tables_dir), reads the stored input tables with their declared schemas and
returns a DataFrame. Jobs that quarantine input write it to a warehouse of their own under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import bands as BD
from quoteflow.operators import bars as B
from quoteflow.operators.quality import reject_summary as summarize_rejects
from quoteflow.plans import extract as X
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.load import Source, open_warehouse, reject_rows, typed_rows
from quoteflow.schema import BAR_FIELDS
from quoteflow.session import written
from quoteflow.sinks.tables import Warehouse
from quoteflow.sources.payloads import flatten_payloads, parse_payloads, payload_rejects

BATCH_COLUMNS = ("extracted_at", "quote_key", "symbol", *BAR_FIELDS, "company", "sector", "industry")


def extract_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, stamped, deduplicated and enriched bars of every run of the quote responses.

    The watchlist is checked against the company master first. Responses are parsed once and written; the quarantine
    of unusable ones and entries, with their reason, and the batch both read that.
    """
    inp = Inputs(spark, tables_dir)
    dim, rows = X.watched_dimension(inp.master, inp.watchlist)
    parsed = written(parse_payloads(inp.payloads).drop("landed_at"), "parsed_payloads")
    wh = Warehouse.fresh(spark, "extract_batch")
    wh.ensure_tables()
    wh.write_payload_rejects(payload_rejects(parsed))
    batch = B.keyed(B.enrich(B.survivors(flatten_payloads(parsed, dedupe=False), B.PAYLOAD_ORDER), dim, rows))
    return batch.select(*BATCH_COLUMNS, "chunk", "bar_pos")


def extract_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same extraction for the bulk feed, one batch per run."""
    inp = Inputs(spark, tables_dir)
    batch = X.feed_batch(inp.feed, inp.master, inp.watchlist)
    return batch.select(*BATCH_COLUMNS, "file_id", "line_no")


def distinct_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bars of each run, with the first arrival's position and the number of copies."""
    inp = Inputs(spark, tables_dir)
    r = X.resolved_payload_bars(inp.payloads)
    return r.select("run_at", "symbol", *BAR_FIELDS, "chunk", "bar_pos", "copies")


def first_bar_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first distinct bar per run, symbol and date text, with the number set aside."""
    inp = Inputs(spark, tables_dir)
    r = X.resolved_payload_bars(inp.payloads)
    return r.where(F.col("key_rank") == 1).select(
        "run_at", "symbol", *BAR_FIELDS, "chunk", "bar_pos", "dropped"
    )


def conform_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's rows converted to the declared history types; rows that fail are left out."""
    inp = Inputs(spark, tables_dir)
    typed = X.classified_payload_bars(inp.payloads, inp.master, inp.watchlist)
    return typed_rows(typed).select(
        "extracted_at", "quote_key", "trade_date", "symbol", "company", "sector", "industry",
        "open", "high", "low", "close", "volume",
    )


def _quarantined(spark: SparkSession, src: Source, name: str) -> DataFrame:
    wh = open_warehouse(Warehouse.fresh(spark, name), None)
    wh.write_rejects(reject_rows(src))
    return wh.read_rejects()


def rejected_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bars of each run that do not load, with the first reason, read from quarantine."""
    inp = Inputs(spark, tables_dir)
    c = X.classified_payload_bars(inp.payloads, inp.master, inp.watchlist)
    q = _quarantined(spark, Source(c, "payload", "payload_id", "bar_pos", "chunk"), "rejected_bars")
    return q.select(
        "run_at", "chunk", "symbol", F.col("position").alias("bar_pos"), *BAR_FIELDS, "reason"
    )


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed lines of each run that do not load, with the first reason."""
    inp = Inputs(spark, tables_dir)
    c = X.classified_feed_bars(inp.feed, inp.master, inp.watchlist)
    q = _quarantined(spark, Source(c, "feed", "file_id", "line_no"), "feed_rejects")
    return q.select(
        "run_at",
        F.col("unit_id").alias("file_id"),
        F.col("position").alias("line_no"),
        "symbol",
        F.col("datetime").alias("bar_date"),
        *BAR_FIELDS[1:],
        "reason",
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected bars of the quote responses per run and reason."""
    inp = Inputs(spark, tables_dir)
    c = X.classified_payload_bars(inp.payloads, inp.master, inp.watchlist)
    return summarize_rejects(c.where(F.col("reason").isNotNull())).select(
        "run_at", "reason", F.col("rows").cast("bigint")
    )


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run's batch numbered by date text descending, then symbol."""
    inp = Inputs(spark, tables_dir)
    payloads = X.newest_run(inp.payloads)
    return B.newest_first(X.payload_batch(payloads, inp.master, inp.watchlist))


def batch_latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the greatest real date among its bars, and its number of bars."""
    inp = Inputs(spark, tables_dir)
    batch = X.payload_batch(inp.payloads, inp.master, inp.watchlist)
    return BD.latest_dates(batch).select("run_at", "latest_date", F.col("bars").cast("bigint"))


def latest_day_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the bars dated on the run's latest date, with the raw close text."""
    inp = Inputs(spark, tables_dir)
    batch = X.payload_batch(inp.payloads, inp.master, inp.watchlist)
    return BD.latest_day_bars(batch, BD.latest_dates(batch))
