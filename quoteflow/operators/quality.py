"""Data-quality reports over the landed inputs and the load's rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.text import listed_form


def missing_symbols(runs: DataFrame, watchlist: DataFrame, batch: DataFrame) -> DataFrame:
    """Per run and distinct watched symbol: symbols with no bar in the run's batch.

    ``runs`` holds every run (one row each, including runs whose responses were all rejected);
    the run side is small and the pairing is the report's own definition.
    """
    listed = watchlist.select("symbol").distinct()
    present = batch.select("run_at", "symbol").distinct()
    return listed.crossJoin(runs.select("run_at").distinct()).join(
        present, ["run_at", "symbol"], "left_anti"
    ).select("run_at", "symbol")


def symbol_variants(feed_lines: DataFrame, master: DataFrame) -> DataFrame:
    """Feed symbols matching no master symbol exactly but matching one once trimmed and upper-cased."""
    listed = master.select(F.col("symbol").alias("listed_symbol")).distinct()
    per_symbol = feed_lines.groupBy("symbol").agg(F.count(F.lit(1)).alias("lines"))
    unmatched = per_symbol.join(master.select("symbol"), "symbol", "left_anti")
    hits = unmatched.join(listed, listed_form(F.col("symbol")) == F.col("listed_symbol"))
    return hits.groupBy("symbol", "lines").agg(F.min("listed_symbol").alias("listed_symbol")).select(
        "symbol", "listed_symbol", F.col("lines").cast("bigint")
    )


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per delivered file: copies, distinct lines and symbols, and the greatest line number."""
    per_line = feed.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first("symbol").alias("symbol"),
        F.min("run_at").alias("run_at"),
        F.min("landed_at").alias("landed_at"),
    )
    return per_line.groupBy("file_id").agg(
        F.min("run_at").alias("run_at"),
        F.min("landed_at").alias("landed_at"),
        F.min_by("__copies", "line_no").cast("int").alias("copies"),
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count_distinct("symbol").cast("int").alias("symbols"),
        F.max("line_no").cast("int").alias("max_line"),
    )


def late_units(units: DataFrame, source: str) -> DataFrame:
    """Units (unit_id, run_at, landed_at) that landed after a unit of a newer run.

    The greatest run_at landed strictly before each unit is a running maximum over arrival
    times. It is computed per arrival day, with each day's carry-in from a running maximum over
    the small per-day table, so no task holds more than one day of arrivals.
    """
    u = units.dropDuplicates(["unit_id"]).withColumn("__day", F.to_date("landed_at"))
    per_time = u.groupBy("__day", "landed_at").agg(F.max("run_at").alias("__max_run"))
    per_day = per_time.groupBy("__day").agg(F.max("__max_run").alias("__day_max"))
    carry = per_day.withColumn(
        "__carry",
        F.max("__day_max").over(Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__day", "__carry")
    within = Window.partitionBy("__day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    before = per_time.withColumn("__in_day", F.max("__max_run").over(within)).join(carry, "__day")
    newer = F.greatest(F.col("__in_day"), F.col("__carry"))
    prior = before.select("landed_at", newer.alias("newer_run_at"))
    return (
        u.join(prior, "landed_at")
        .where(F.col("newer_run_at") > F.col("run_at"))
        .select(
            F.lit(source).alias("source"),
            F.col("unit_id").cast("bigint").alias("unit_id"),
            "run_at",
            "landed_at",
            "newer_run_at",
        )
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected bars per run and reason."""
    return rejects.groupBy("run_at", "reason").agg(F.count(F.lit(1)).alias("rows"))
