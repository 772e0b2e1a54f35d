"""Reviews of what was loaded and alerted: period bars, differences between sources, past alerts.

Each job takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import bands as BD
from quoteflow.operators.upsert import VALUE_COLUMNS, newest_per_key
from quoteflow.plans import extract as X
from quoteflow.plans.history import load_all_sources
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.load import typed_rows
from quoteflow.session import written


def roll_up(history: DataFrame, lengths: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Weekly and monthly bars per symbol; a value that no day has is null."""
    date = F.col("trade_date")
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc(date, p).alias("period_start")) for p in lengths))
    days = history.where(F.col("symbol").isNotNull() & date.isNotNull()).select("*", F.inline(periods))

    def at(column: str) -> F.Column:
        return F.when(F.col(column).isNotNull(), F.struct("trade_date", "quote_key"))

    return days.groupBy("symbol", "period", "period_start").agg(
        F.min_by("open", at("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", at("close")).alias("close"),
        F.sum(F.col("volume").cast("bigint")).alias("volume"),
        F.count_distinct("trade_date").cast("int").alias("days"),
    )


def period_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly bars of the stored history."""
    return roll_up(Inputs(spark, tables_dir).history)


def _newest_values(bars: DataFrame, source: str) -> DataFrame:
    """Per key, the values of the newest classified bar that loads, named after their ``source``."""
    return newest_per_key(typed_rows(bars)).select(
        "quote_key", "symbol", "trade_date", F.col("extracted_at").alias(f"{source}_run_at"),
        *(F.col(c).alias(f"{source}_{c}") for c in VALUE_COLUMNS),
    )


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols and days for which the newest response and the newest feed line differ in a value.

    Responses hold watched symbols only, the feed all. So feed lines of symbols without a response that loads are left out first.
    """
    inp = Inputs(spark, tables_dir)
    response = written(_newest_values(X.classified_payload_bars(inp.payloads, inp.master, inp.watchlist), "response"), "newest_responses")
    symbols = response.select("symbol").distinct()
    if symbols.count() <= X.BROADCAST_COMPANIES:
        symbols = F.broadcast(symbols)
    feed = _newest_values(X.classified_feed_bars(inp.feed.join(symbols, "symbol", "left_semi"), inp.master, inp.watchlist), "feed")
    both = response.join(feed.drop("symbol", "trade_date"), "quote_key")
    same = [F.col(f"response_{c}").eqNullSafe(F.col(f"feed_{c}")) for c in VALUE_COLUMNS]
    return both.where(~F.forall(F.array(*same), lambda c: c)).select(
        "quote_key", "symbol", "trade_date", "response_run_at", "feed_run_at",
        *(f"{name}_{c}" for c in VALUE_COLUMNS for name in ("response", "feed")),
    )


def review_alerts(batch: DataFrame, bands: DataFrame, history: DataFrame) -> DataFrame:
    """Per run and band that was breached then or is by the final closes: what both say, and the verdict."""
    latest = BD.latest_dates(batch).select("run_at", "latest_date")
    then = BD.latest_day_bars(batch, latest).select("run_at", "symbol", BD.as_double(F.col("close")).alias("close"))
    # a key is a symbol and ten characters of date
    day = F.try_to_date(F.expr("right(quote_key, 10)"), "yyyy-MM-dd")
    finals = history.where(F.col("trade_date").isNotNull()).select(
        F.expr("left(quote_key, length(quote_key) - 10)").alias("symbol"), day.alias("latest_date"), F.col("close").alias("final_close")
    )
    now = finals.join(bands.select("symbol"), "symbol", "left_semi").join(latest, "latest_date").drop("latest_date")
    both = then.join(now, ["run_at", "symbol"], "full").join(bands, "symbol").join(latest, "run_at")
    bounds = F.col("min_price"), F.col("max_price")
    judged = both.withColumns({
        "status": BD.status(F.col("close"), *bounds),
        "final_status": BD.status(F.col("final_close").cast("double"), *bounds),
    })
    alerted, breached = (F.col(c).isin("below", "above") for c in ("status", "final_status"))
    verdict = (
        F.when(F.col("status") == F.col("final_status"), "confirmed")
        .when(alerted & breached, "reversed")
        .when(alerted, "false_alarm")
        .otherwise("missed")
    )
    return judged.where(alerted | breached).select(
        "run_at", "symbol", "latest_date", "status", "close", "final_status", "final_close", verdict.alias("verdict")
    )


def alert_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of all runs of the quote responses, judged by the closes that both sources ended with."""
    inp = Inputs(spark, tables_dir)
    return review_alerts(X.payload_closes(inp.payloads), inp.bands, load_all_sources(spark, tables_dir))


# Reference SQL (DuckDB dialect, input tables as views under their names); the tests compare the job with it.

PERIOD_BARS_SQL = """
WITH days AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', trade_date) AS DATE) AS period_start FROM quote_history
  UNION ALL
  SELECT *, 'month', CAST(date_trunc('month', trade_date) AS DATE) FROM quote_history)
SELECT symbol, period, period_start,
       first(open ORDER BY trade_date, quote_key) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date, quote_key) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(DISTINCT trade_date) AS INTEGER) AS days
FROM days WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY symbol, period, period_start
"""
