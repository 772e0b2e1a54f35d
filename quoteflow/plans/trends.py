"""How prices moved: spells outside a band, daily trends per symbol, months per sector.

Each job takes (spark, tables_dir) and returns a DataFrame. Windows run over the days of one symbol,
whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.operators.bands import judged_quotes
from quoteflow.plans.extract import watched_dimension
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.reviews import roll_up

SHORT, LONG, YEAR = 20, 200, 260


def spells(history: DataFrame, bands: DataFrame) -> DataFrame:
    """Per band, each run of quoted days with closes on the same side outside it.

    Days without a quote are passed over. ``ongoing`` spells reach to the band's last quoted day.
    """
    band = Window.partitionBy("symbol")
    days = band.orderBy("trade_date")
    turns = ~F.col("status").eqNullSafe(F.lag("status").over(days))
    numbered = (
        judged_quotes(history, bands)
        .withColumns({"turns": turns, "last_quote": F.max("trade_date").over(band)})
        .withColumn("spell", F.count_if("turns").over(days))
    )
    depth = F.when(F.col("status") == "below", F.col("close")).otherwise(-F.col("close"))
    found = numbered.where(F.col("status").isin("below", "above")).groupBy("symbol", "spell").agg(
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
        F.first("status").alias("status"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min(F.struct(depth.alias("depth"), "trade_date", "close")).alias("extreme"),
        F.first("last_quote").alias("last_quote"),
    )
    return found.select(
        "symbol", "first_day", "last_day", "status", "days",
        F.col("extreme.close").alias("extreme_close"), F.col("extreme.trade_date").alias("extreme_day"),
        (F.col("last_day") == F.col("last_quote")).alias("ongoing"),
    )


def breach_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each breach of a band began in the stored history, how long it lasted and how far it went."""
    inp = Inputs(spark, tables_dir)
    return spells(inp.history, inp.bands)


def trends(history: DataFrame) -> DataFrame:
    """Per symbol and quoted day: change since the day before, moving averages, and the year's high and low.

    Of rows with the same symbol and day, the one with the smallest key counts. All windows share one shuffle, and
    their cost doesn't grow with their length: averages are differences of exact running sums. For highs and lows the days
    are cut into blocks of a year. A year that ends on some day is the end of one block and the start of the next.
    """
    symbol, block = Window.partitionBy("symbol"), Window.partitionBy("symbol", "block")
    days = symbol.orderBy("trade_date")
    running = Window.unboundedPreceding, 0
    up, down = block.orderBy("trade_date").rowsBetween(*running), block.orderBy(F.desc("trade_date")).rowsBetween(*running)
    repeated = F.lag("trade_date").over(symbol.orderBy("trade_date", "quote_key")).eqNullSafe(F.col("trade_date"))
    quoted = history.where("symbol IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL")
    summed = quoted.withColumn("repeated", repeated).where("NOT repeated").withColumns({
        "before": F.lag("close").over(days),
        "total": F.sum("close").over(days.rowsBetween(*running)),
        "day": F.row_number().over(days),
    }).withColumn("block", F.floor((F.col("day") - 1) / YEAR))
    ranged = summed.withColumns({"high_end": F.max("high").over(down), "low_end": F.min("low").over(down)}).withColumns({
        "high_260": F.greatest(F.max("high").over(up), F.lag("high_end", YEAR - 1).over(days)),
        "low_260": F.least(F.min("low").over(up), F.lag("low_end", YEAR - 1).over(days)),
    })

    def average(n: int) -> F.Column:
        earlier = F.coalesce(F.lag("total", n).over(days), F.lit(0))
        return F.when(F.col("day") >= n, (F.col("total") - earlier).cast("double") / n)

    return ranged.select(
        "symbol", "trade_date", "close", change_pct(F.col("close"), F.col("before")).alias("change_pct"),
        average(SHORT).alias("avg_20"), average(LONG).alias("avg_200"), "high_260", "low_260",
    )


def change_pct(close: F.Column, before: F.Column) -> F.Column:
    """Change in per cent; null if either is null or ``before`` is 0."""
    return F.try_divide(100 * (close - before).cast("double"), before.cast("double"))


def price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends of every symbol and day of the stored history."""
    return trends(Inputs(spark, tables_dir).history)


def sector_months(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Per month, and per sector or industry of ``companies``: how many rose or fell, and the mean and median change.

    A company's change compares its last close of the month with that of the calendar month before.
    The median is exact; a group holds at most one value per company.
    """
    closes = roll_up(history.join(companies.select("symbol"), "symbol", "left_semi"), ("month",)).select("symbol", F.col("period_start").alias("month"), "close")
    months = Window.partitionBy("symbol").orderBy("month")
    before = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("close").over(months))
    changes = closes.withColumn("change", change_pct(F.col("close"), before)).where("change IS NOT NULL").join(companies, "symbol")
    levels = F.array(
        F.struct(F.lit("sector").alias("level"), F.lit(None).cast("string").alias("industry")),
        F.struct(F.lit("industry").alias("level"), F.col("industry")),
    )
    return changes.select("month", "sector", "change", F.inline(levels)).groupBy("month", "level", "sector", "industry").agg(
        F.count(F.lit(1)).cast("int").alias("symbols"),
        F.count_if(F.col("change") > 0).cast("int").alias("rising"),
        F.count_if(F.col("change") < 0).cast("int").alias("falling"),
        F.avg("change").alias("mean_pct"),
        F.median("change").alias("median_pct"),
    )


def sector_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the stored history by sector and industry of the watched companies."""
    inp = Inputs(spark, tables_dir)
    companies, _ = watched_dimension(inp.master, inp.watchlist)
    return sector_months(inp.history, companies)


# Reference SQL (DuckDB dialect, input tables as views under their names); the tests compare the jobs with it.

BREACH_SPELLS_SQL = """
WITH quotes AS (
  SELECT symbol, trade_date, first(close ORDER BY quote_key) AS close FROM quote_history
  WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date),
judged AS (
  SELECT symbol, trade_date, close,
         CASE WHEN close < min_price THEN 'below' WHEN close > max_price THEN 'above' ELSE 'ok' END AS status
  FROM quotes JOIN price_bands USING (symbol) WHERE close IS NOT NULL),
spells AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
            - row_number() OVER (PARTITION BY symbol, status ORDER BY trade_date) AS spell
  FROM judged)
SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day, status, CAST(count(*) AS INTEGER) AS days,
       CASE status WHEN 'below' THEN min(close) ELSE max(close) END AS extreme_close,
       first(trade_date ORDER BY CASE status WHEN 'below' THEN close ELSE -close END, trade_date) AS extreme_day,
       max(trade_date) = (SELECT max(j.trade_date) FROM judged j WHERE j.symbol = s.symbol) AS ongoing
FROM spells s WHERE status <> 'ok' GROUP BY symbol, status, spell
"""

PRICE_TRENDS_SQL = """
WITH quotes AS (
  SELECT * FROM quote_history WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_key) = 1)
SELECT symbol, trade_date, close,
       100 * CAST(close - lag(close) OVER days AS DOUBLE) / nullif(CAST(lag(close) OVER days AS DOUBLE), 0) AS change_pct,
       CASE WHEN row_number() OVER days >= 20
            THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING) END AS avg_20,
       CASE WHEN row_number() OVER days >= 200
            THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING) END AS avg_200,
       max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 259 PRECEDING) AS high_260,
       min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 259 PRECEDING) AS low_260
FROM quotes WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
"""

SECTOR_PERFORMANCE_SQL = r"""
WITH closes AS (
  SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
         last(close ORDER BY trade_date, quote_key) FILTER (WHERE close IS NOT NULL) AS close
  FROM quote_history WHERE trade_date IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT a.month, 100 * CAST(a.close - b.close AS DOUBLE) / CAST(b.close AS DOUBLE) AS change,
         CASE WHEN NOT regexp_full_match(m.sector, '\s*') THEN m.sector END AS sector,
         CASE WHEN NOT regexp_full_match(m.industry, '\s*') THEN m.industry END AS industry
  FROM closes a JOIN closes b ON b.symbol = a.symbol AND b.month = a.month - INTERVAL 1 MONTH AND b.close <> 0
  JOIN company_master m ON m.symbol = a.symbol
  WHERE a.close IS NOT NULL AND a.symbol IN (SELECT symbol FROM watchlist)),
levels AS (
  SELECT month, 'sector' AS level, sector, NULL AS industry, change FROM changes
  UNION ALL
  SELECT month, 'industry', sector, industry, change FROM changes)
SELECT month, level, sector, industry, CAST(count(*) AS INTEGER) AS symbols,
       CAST(count(*) FILTER (WHERE change > 0) AS INTEGER) AS rising,
       CAST(count(*) FILTER (WHERE change < 0) AS INTEGER) AS falling,
       avg(change) AS mean_pct, median(change) AS median_pct
FROM levels GROUP BY month, level, sector, industry
"""
