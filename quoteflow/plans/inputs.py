"""The input tables of a deployment, read with declared schemas from one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quoteflow.sources.tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields fewer partitions.

    A table stored as one unsplittable file scans in one task, which would parse every response
    or line serially; a large table stored as many files is left as scanned, with no shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


class Inputs:
    """Lazy handles on the stored input tables under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @cached_property
    def payloads(self) -> DataFrame:
        return spread(self._t("quote_payloads"))

    @cached_property
    def replies(self) -> DataFrame:
        return self._t("quote_replies")

    @cached_property
    def feed(self) -> DataFrame:
        return spread(self._t("bar_feed"))

    @cached_property
    def master(self) -> DataFrame:
        return self._t("company_master")

    @cached_property
    def watchlist(self) -> DataFrame:
        return self._t("watchlist")

    @cached_property
    def bands(self) -> DataFrame:
        return self._t("price_bands")

    @cached_property
    def history(self) -> DataFrame:
        return spread(self._t("quote_history"))
