"""Scans and data-quality reports over the landed inputs.

Each job takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import bars as B
from quoteflow.operators import quality as Q
from quoteflow.plans import extract as X
from quoteflow.plans.inputs import Inputs
from quoteflow.sinks.tables import Warehouse
from quoteflow.sources import companies as C
from quoteflow.sources import payloads as P
from quoteflow.sources.feed import feed_lines
from quoteflow.sources.rules import read_rules as rules_of


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct response: usable or not, its reason, entries and bars."""
    inp = Inputs(spark, tables_dir)
    c = P.classify_payloads(P.parse_payloads(inp.payloads))
    return c.select(
        "payload_id", "run_at", "landed_at", "chunk", "valid", "reason",
        F.col("entries").cast("int"), F.col("bars").cast("bigint"),
    )


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable responses and entries with their reason, written to and read from quarantine."""
    inp = Inputs(spark, tables_dir)
    wh = Warehouse.fresh(spark, "payload_rejects")
    wh.ensure_tables()
    wh.write_payload_rejects(P.payload_rejects(P.parse_payloads(inp.payloads)))
    return wh.read_payload_rejects().select("payload_id", "run_at", "symbol", "reason")


def flatten_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw text row per bar of every usable entry, tagged with symbol and position."""
    inp = Inputs(spark, tables_dir)
    return P.flatten_payloads(P.parse_payloads(inp.payloads))


def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened responses and distinct feed lines in one raw layout, tagged with their source."""
    inp = Inputs(spark, tables_dir)
    return B.combine_sources(
        P.flatten_payloads(P.parse_payloads(inp.payloads)), feed_lines(inp.feed)
    )


def enrich_feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feed line with the watched company attributes of its exact symbol."""
    inp = Inputs(spark, tables_dir)
    dim, rows = X.watched_dimension(inp.master, inp.watchlist)
    lines = feed_lines(inp.feed).select("file_id", "line_no", "symbol")
    return B.enrich(lines, dim, rows).select(
        "file_id", "line_no", "symbol", "company", "sector", "industry"
    )


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company master as symbol, company, sector, industry, blank text as null."""
    return C.read_companies(Inputs(spark, tables_dir).master)


def watched_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows of watched symbols."""
    inp = Inputs(spark, tables_dir)
    return C.watched_companies(C.read_companies(inp.master), inp.watchlist)


def unknown_watchlist_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist symbols with no company master row."""
    inp = Inputs(spark, tables_dir)
    return C.unknown_watchlist_symbols(inp.watchlist, inp.master)


def duplicate_company_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with several company master rows, flagged when watched."""
    inp = Inputs(spark, tables_dir)
    return C.duplicate_company_symbols(inp.master, inp.watchlist)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule row per watched symbol with its band, if any."""
    inp = Inputs(spark, tables_dir)
    return rules_of(inp.watchlist, inp.bands)


def missing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the watched symbols that received no bar."""
    inp = Inputs(spark, tables_dir)
    batch = X.payload_batch(inp.payloads, inp.master, inp.watchlist)
    return Q.missing_symbols(inp.payloads.select("run_at"), inp.watchlist, batch)


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed symbols that match a listed company only after trimming and upper-casing."""
    inp = Inputs(spark, tables_dir)
    return Q.symbol_variants(feed_lines(inp.feed), inp.master)


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered feed file: copies, lines, symbols and the greatest line number."""
    inp = Inputs(spark, tables_dir)
    return Q.feed_file_audit(inp.feed).select(
        "file_id", "run_at", "landed_at", "copies", "lines", "symbols", "max_line"
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and feed files that landed after a unit of a newer run of the same source."""
    inp = Inputs(spark, tables_dir)
    payloads = inp.payloads.select(F.col("payload_id").alias("unit_id"), "run_at", "landed_at")
    files = inp.feed.select(F.col("file_id").alias("unit_id"), "run_at", "landed_at")
    return Q.late_units(payloads, "payload").unionByName(Q.late_units(files, "feed"))


# Reference SQL (DuckDB dialect, input tables as views under their names) stating what each
# report returns; the tests compare the jobs above with it.

READ_COMPANIES_SQL = r"""
SELECT symbol,
       CASE WHEN regexp_full_match(coalesce(name, ''), '\s*') THEN NULL ELSE name END AS company,
       CASE WHEN regexp_full_match(coalesce(sector, ''), '\s*') THEN NULL ELSE sector END AS sector,
       CASE WHEN regexp_full_match(coalesce(industry, ''), '\s*') THEN NULL ELSE industry END AS industry
FROM company_master
"""

WATCHED_COMPANIES_SQL = r"""
SELECT symbol,
       CASE WHEN regexp_full_match(coalesce(name, ''), '\s*') THEN NULL ELSE name END AS company,
       CASE WHEN regexp_full_match(coalesce(sector, ''), '\s*') THEN NULL ELSE sector END AS sector,
       CASE WHEN regexp_full_match(coalesce(industry, ''), '\s*') THEN NULL ELSE industry END AS industry
FROM company_master
WHERE symbol IN (SELECT symbol FROM watchlist)
"""

UNKNOWN_WATCHLIST_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM watchlist
WHERE symbol NOT IN (SELECT symbol FROM company_master)
"""

DUPLICATE_COMPANY_SYMBOLS_SQL = """
SELECT m.symbol,
       CAST(count(*) AS INTEGER) AS rows,
       CAST(count(DISTINCT (m.name, m.sector, m.industry)) AS INTEGER) AS variants,
       bool_or(w.symbol IS NOT NULL) AS watched
FROM company_master m
LEFT JOIN (SELECT DISTINCT symbol FROM watchlist) w ON w.symbol = m.symbol
GROUP BY m.symbol
HAVING count(*) >= 2
"""

READ_RULES_SQL = """
SELECT w.symbol, b.min_price, b.max_price,
       b.symbol IS NOT NULL AS has_band,
       coalesce(b.min_price > b.max_price, false) AS inverted
FROM (SELECT DISTINCT symbol FROM watchlist) w
LEFT JOIN price_bands b ON b.symbol = w.symbol
"""

FEED_FILE_AUDIT_SQL = """
SELECT file_id,
       min(run_at) AS run_at,
       min(landed_at) AS landed_at,
       CAST(count(*) FILTER (WHERE line_no = (SELECT min(line_no) FROM bar_feed f2
                                              WHERE f2.file_id = f.file_id)) AS INTEGER) AS copies,
       CAST(count(DISTINCT line_no) AS INTEGER) AS lines,
       CAST(count(DISTINCT symbol) AS INTEGER) AS symbols,
       CAST(max(line_no) AS INTEGER) AS max_line
FROM bar_feed f
GROUP BY file_id
"""

SYMBOL_VARIANTS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_id, line_no, symbol FROM bar_feed),
     variants AS (
       SELECT symbol, count(*) AS lines FROM lines
       WHERE symbol NOT IN (SELECT symbol FROM company_master)
       GROUP BY symbol)
SELECT v.symbol, min(m.symbol) AS listed_symbol, CAST(v.lines AS BIGINT) AS lines
FROM variants v
JOIN company_master m
  ON upper(regexp_replace(v.symbol, '^\s+|\s+$', '', 'g')) = m.symbol
GROUP BY v.symbol, v.lines
"""

LATE_ARRIVALS_SQL = """
WITH units AS (
  SELECT 'payload' AS source, payload_id AS unit_id, run_at, landed_at
  FROM (SELECT DISTINCT payload_id, run_at, landed_at FROM quote_payloads)
  UNION ALL
  SELECT 'feed', file_id, run_at, landed_at
  FROM (SELECT DISTINCT file_id, run_at, landed_at FROM bar_feed)
),
judged AS (
  SELECT u.*,
         (SELECT max(o.run_at) FROM units o
          WHERE o.source = u.source AND o.landed_at < u.landed_at) AS newer_run_at
  FROM units u
)
SELECT source, CAST(unit_id AS BIGINT) AS unit_id, run_at, landed_at, newer_run_at
FROM judged WHERE newer_run_at > run_at
"""
