"""Declared schemas of the inputs and of the history table."""

from __future__ import annotations

from pyspark.sql import types as T

# The six bar fields, in the order the vendor sends them.
BAR_FIELDS = ("datetime", "open", "high", "low", "close", "volume")
PRICE_FIELDS = ("open", "high", "low", "close")

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

QUOTE_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("replied_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

BAR_FEED = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)

COMPANY_MASTER = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

WATCHLIST = T.StructType([T.StructField("symbol", T.StringType())])

PRICE_BANDS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
    ]
)

PRICE = T.DecimalType(10, 2)

# The history table: 12 columns in table order.
HISTORY = T.StructType(
    [
        T.StructField("quote_key", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)

# Declared text widths of the history table; longer values are rejected before loading.
MAX_LENGTHS = {"symbol": 50, "company": 300, "sector": 50, "industry": 100}

# The JSON shape of one bar and of one symbol entry of a quote response.
BAR_TYPE = "struct<datetime: string, open: string, high: string, low: string, close: string, volume: string>"
ENTRY_TYPE = f"struct<values: array<{BAR_TYPE}>>"

# Partition column of the stored history: the yyyy-MM month of the date that ends the key.
KEY_MONTH = "key_month"
