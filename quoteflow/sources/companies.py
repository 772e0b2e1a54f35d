"""The company master and its validation against the watchlist.

Enrichment attaches attributes only from company rows of watched symbols. A watched symbol with
no company row, or with several, would silently lose or multiply bars, so extraction checks the
watchlist first and fails naming the offending symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.text import blank_to_null

# Column names of the company CSV as the vendor file names them, mapped to ours.
CSV_COLUMNS = {"Simbolo": "symbol", "Nombre": "name", "Sector": "sector", "Industria": "industry"}


def read_company_csv(
    spark: SparkSession, path: str, sep: str = ";", columns: dict[str, str] | None = None
) -> DataFrame:
    """Read a company CSV with a header, binding columns by name (order and extras ignored)."""
    raw = spark.read.csv(path, sep=sep, header=True, escape='"', inferSchema=False)
    mapping = columns or CSV_COLUMNS
    renamed = raw.withColumnsRenamed({k: v for k, v in mapping.items() if k in raw.columns})
    return renamed.select("symbol", "name", "sector", "industry")


def read_companies(master: DataFrame) -> DataFrame:
    """symbol, company, sector, industry, blanks cleaned to null, one row per master row."""
    return master.select(
        F.col("symbol"),
        blank_to_null(F.col("name")).alias("company"),
        blank_to_null(F.col("sector")).alias("sector"),
        blank_to_null(F.col("industry")).alias("industry"),
    )


def watched_companies(companies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Company rows whose symbol is on the watchlist, exact match; repeats on the list count once."""
    return companies.join(watchlist.select("symbol"), "symbol", "left_semi")


def unknown_watchlist_symbols(watchlist: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct watchlist symbols that equal no company master symbol."""
    return (
        watchlist.select("symbol")
        .distinct()
        .join(master.select("symbol"), "symbol", "left_anti")
    )


def duplicate_company_symbols(master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Symbols with two or more master rows: rows, distinct attribute variants, watched flag."""
    variant = F.struct("name", "sector", "industry")
    dups = (
        master.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).cast("int").alias("rows"),
            F.count_distinct(F.to_json(F.array(variant))).cast("int").alias("variants"),
        )
        .where(F.col("rows") >= 2)
    )
    listed = watchlist.select("symbol").distinct().withColumn("watched", F.lit(True))
    return dups.join(listed, "symbol", "left").select(
        "symbol", "rows", "variants", F.coalesce("watched", F.lit(False)).alias("watched")
    )


def check_watchlist(master: DataFrame, watchlist: DataFrame) -> int:
    """Raise ``ValueError`` naming watched symbols with no company row or with several.

    Returns the number of watched company rows (one per distinct watched symbol), which sizes
    the enrichment join.
    """
    counts = master.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    problems = (
        watchlist.select("symbol")
        .distinct()
        .join(counts, "symbol", "left")
        .select("symbol", F.coalesce("n", F.lit(0)).alias("n"))
    )
    summary = problems.agg(
        F.count(F.lit(1)).alias("watched"),
        F.count(F.when(F.col("n") != 1, 1)).alias("bad"),
    ).collect()[0]
    found = []
    if summary.bad:
        found = problems.where(F.col("n") != 1).orderBy("symbol").collect()
    if found:
        missing = [r.symbol for r in found if r.n == 0]
        repeated = [r.symbol for r in found if r.n > 1]
        parts = []
        if missing:
            parts.append("no company row: " + ", ".join(missing))
        if repeated:
            parts.append("several company rows: " + ", ".join(repeated))
        raise ValueError("watchlist symbols fail the company check (" + "; ".join(parts) + ")")
    return summary.watched
