"""Reading the stored input tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow import schema

SCHEMAS = {
    "quote_payloads": schema.QUOTE_PAYLOADS,
    "quote_replies": schema.QUOTE_REPLIES,
    "bar_feed": schema.BAR_FEED,
    "company_master": schema.COMPANY_MASTER,
    "watchlist": schema.WATCHLIST,
    "price_bands": schema.PRICE_BANDS,
    "quote_history": schema.HISTORY,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
