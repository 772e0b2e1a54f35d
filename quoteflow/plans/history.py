"""History jobs: table creation, staging, keyed upserts, loads of every run, and history reports.

Each job takes (spark, tables_dir) and returns a DataFrame. Jobs that write tables do so in a
warehouse of their own under the session's shared folder, seeded from the stored history, and
return what they read back from it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import bands as BD
from quoteflow.operators import bars as B
from quoteflow.operators import history as H
from quoteflow.operators import upsert as U
from quoteflow.plans import extract as X
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.load import Source, load, open_warehouse, typed_rows
from quoteflow.schema import HISTORY_COLUMNS
from quoteflow.sinks.tables import Warehouse

# Bars per symbol the quote request asks for: about one year of trading days.
LAST_N = 260

# Runs up to this extraction time make up the history a resumed load continues from.
AS_OF_CUTOFF = datetime(2024, 9, 30, 23, 59, 59, 999999)


def payload_source(payloads: DataFrame, master: DataFrame, watchlist: DataFrame) -> Source:
    c = X.classified_payload_bars(payloads, master, watchlist)
    return Source(c, "payload", "payload_id", "bar_pos", "chunk")


def feed_source(feed: DataFrame, master: DataFrame, watchlist: DataFrame) -> Source:
    c = X.classified_feed_bars(feed, master, watchlist)
    return Source(c, "feed", "file_id", "line_no")


def _loaded(spark: SparkSession, inp: Inputs, sources: list[Source], job: str) -> DataFrame:
    wh = open_warehouse(Warehouse.fresh(spark, job), inp.history)
    load(wh, sources, job)
    return wh.read_history()


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of the quote responses upserted into history, newest run winning per key."""
    inp = Inputs(spark, tables_dir)
    return _loaded(spark, inp, [payload_source(inp.payloads, inp.master, inp.watchlist)], "load_history")


def load_feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of the bulk feed upserted into history, newest run winning per key."""
    inp = Inputs(spark, tables_dir)
    return _loaded(spark, inp, [feed_source(inp.feed, inp.master, inp.watchlist)], "load_feed_history")


def load_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of both sources upserted into one history; per key the greatest run_at wins."""
    inp = Inputs(spark, tables_dir)
    sources = [
        payload_source(inp.payloads, inp.master, inp.watchlist),
        feed_source(inp.feed, inp.master, inp.watchlist),
    ]
    return _loaded(spark, inp, sources, "load_all_sources")


def history_as_of(spark: SparkSession, tables_dir: str, cutoff: datetime = AS_OF_CUTOFF) -> DataFrame:
    """History after the quote-response runs extracted at or before ``cutoff``.

    The load records the last applied run, from which a resumed load continues.
    """
    inp = Inputs(spark, tables_dir)
    runs = inp.payloads.where(F.col("run_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return _loaded(spark, inp, [payload_source(runs, inp.master, inp.watchlist)], "history_as_of")


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the namespace and tables if absent, twice over; the history stays as stored."""
    inp = Inputs(spark, tables_dir)
    wh = open_warehouse(Warehouse.fresh(spark, "ensure_tables"), inp.history)
    wh.ensure_tables()
    return wh.read_history()


def _newest_feed_batch(inp: Inputs) -> DataFrame:
    return typed_rows(X.classified_feed_bars(X.newest_run(inp.feed), inp.master, inp.watchlist))


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest quote-response run's converted rows, written to staging and read back."""
    inp = Inputs(spark, tables_dir)
    run = X.newest_run(inp.payloads)
    typed = typed_rows(X.classified_payload_bars(run, inp.master, inp.watchlist))
    wh = Warehouse.fresh(spark, "stage_batch")
    wh.ensure_tables()
    runs = run.select("run_at").distinct()
    wh.stage(typed, runs)
    return wh.read_staging(runs).select(*HISTORY_COLUMNS)


def upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest feed run's converted rows merged into the stored history."""
    inp = Inputs(spark, tables_dir)
    run = X.newest_run(inp.feed)
    src = feed_source(run, inp.master, inp.watchlist)
    return _loaded(spark, inp, [src], "upsert_history")


def retained_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history rows whose key the newest feed run does not hold."""
    inp = Inputs(spark, tables_dir)
    return U.retained(inp.history, _newest_feed_batch(inp)).select(*HISTORY_COLUMNS)


def _payload_typed(inp: Inputs) -> DataFrame:
    return typed_rows(X.classified_payload_bars(inp.payloads, inp.master, inp.watchlist))


def upsert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded quote-response run: history rows kept, replaced and added, and the size after."""
    inp = Inputs(spark, tables_dir)
    return U.upsert_summary(inp.history, _payload_typed(inp), inp.history.count())


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose typed values change when a quote-response run replaces them."""
    inp = Inputs(spark, tables_dir)
    return U.bar_revisions(inp.history, _payload_typed(inp))


def latest_close_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored close per symbol."""
    return H.latest_close_per_symbol(Inputs(spark, tables_dir).history)


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days missing inside each symbol's stored span."""
    return H.history_gaps(Inputs(spark, tables_dir).history)


def last_n_bars(spark: SparkSession, tables_dir: str, n: int = LAST_N) -> DataFrame:
    """Each symbol's ``n`` most recent stored trading days."""
    rows = B.last_n(Inputs(spark, tables_dir).history, n)
    return rows.select("symbol", "trade_date", "close", F.col("rank").cast("int"))


def band_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every band's status on every stored trading day."""
    inp = Inputs(spark, tables_dir)
    return BD.band_status_history(inp.history, inp.bands)


def breach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band: stored days below, above, inside and without a quote, and the first breach."""
    inp = Inputs(spark, tables_dir)
    days = inp.history.where(F.col("trade_date").isNotNull()).select("trade_date").distinct().count()
    return BD.breach_counts(inp.history, inp.bands, days)


# Reference SQL (DuckDB dialect, input tables as views under their names) stating what each
# history report returns; the tests compare the jobs above with it.

LATEST_CLOSE_PER_SYMBOL_SQL = """
SELECT symbol, trade_date, close, volume, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY trade_date DESC, extracted_at DESC NULLS LAST,
                                        quote_key) AS r
  FROM quote_history WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
WHERE r = 1
"""

HISTORY_GAPS_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM quote_history WHERE trade_date IS NOT NULL),
     spans AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM quote_history
               WHERE symbol IS NOT NULL AND trade_date IS NOT NULL GROUP BY symbol)
SELECT s.symbol, d.trade_date
FROM spans s JOIN days d ON d.trade_date > s.lo AND d.trade_date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM quote_history h
                  WHERE h.symbol = s.symbol AND h.trade_date = d.trade_date)
"""

LAST_N_BARS_SQL = """
SELECT symbol, trade_date, close, CAST(rank AS INTEGER) AS rank FROM (
  SELECT symbol, trade_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, quote_key) AS rank
  FROM quote_history WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
WHERE rank <= 260
"""

BAND_STATUS_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM quote_history WHERE trade_date IS NOT NULL)
SELECT d.trade_date, b.symbol, h.close, b.min_price, b.max_price,
       CASE WHEN h.close IS NULL THEN 'no_quote'
            WHEN b.min_price IS NOT NULL AND h.close < b.min_price THEN 'below'
            WHEN b.max_price IS NOT NULL AND h.close > b.max_price THEN 'above'
            ELSE 'ok' END AS status
FROM price_bands b CROSS JOIN days d
LEFT JOIN quote_history h ON h.symbol = b.symbol AND h.trade_date = d.trade_date
"""

BREACH_COUNTS_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM quote_history WHERE trade_date IS NOT NULL),
judged AS (
  SELECT d.trade_date, b.symbol,
         CASE WHEN h.close IS NULL THEN 'no_quote'
              WHEN b.min_price IS NOT NULL AND h.close < b.min_price THEN 'below'
              WHEN b.max_price IS NOT NULL AND h.close > b.max_price THEN 'above'
              ELSE 'ok' END AS status
  FROM price_bands b CROSS JOIN days d
  LEFT JOIN quote_history h ON h.symbol = b.symbol AND h.trade_date = d.trade_date)
SELECT symbol,
       CAST(count(*) FILTER (WHERE status = 'below') AS BIGINT) AS below_days,
       CAST(count(*) FILTER (WHERE status = 'above') AS BIGINT) AS above_days,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok_days,
       CAST(count(*) FILTER (WHERE status = 'no_quote') AS BIGINT) AS no_quote_days,
       min(trade_date) FILTER (WHERE status IN ('below', 'above')) AS first_breach
FROM judged GROUP BY symbol
"""
