"""Watchlist and price-band rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_rules(watchlist: DataFrame, bands: DataFrame) -> DataFrame:
    """One rule row per distinct watched symbol with its band bounds, if any."""
    b = bands.select("symbol", "min_price", "max_price", F.lit(True).alias("has_band"))
    rules = watchlist.select("symbol").distinct().join(b, "symbol", "left")
    inverted = F.coalesce(F.col("min_price") > F.col("max_price"), F.lit(False))
    return rules.select(
        "symbol",
        "min_price",
        "max_price",
        F.coalesce("has_band", F.lit(False)).alias("has_band"),
        inverted.alias("inverted"),
    )


def read_rules_file(
    spark: SparkSession,
    path: str,
    symbols_key: str = "symbols",
    bands_key: str = "bands",
    min_key: str = "min",
    max_key: str = "max",
) -> tuple[DataFrame, DataFrame]:
    """Read a JSON rules document into (watchlist, price_bands) DataFrames.

    The document holds an array of symbols under ``symbols_key`` and an object mapping symbols to
    ``{min, max}`` under ``bands_key``; key names are parameters.
    """
    band = T.StructType([T.StructField(min_key, T.DoubleType()), T.StructField(max_key, T.DoubleType())])
    doc_schema = T.StructType(
        [
            T.StructField(symbols_key, T.ArrayType(T.StringType())),
            T.StructField(bands_key, T.MapType(T.StringType(), band)),
        ]
    )
    doc = spark.read.json(path, schema=doc_schema, multiLine=True)
    watchlist = doc.select(F.explode(symbols_key).alias("symbol"))
    bands = doc.select(F.explode(bands_key).alias("symbol", "b")).select(
        "symbol", F.col("b")[min_key].alias("min_price"), F.col("b")[max_key].alias("max_price")
    )
    return watchlist, bands
