"""Keyed upserts of typed runs into history, as pure DataFrame operators.

Applying runs one by one in ``run_at`` order, each replacing the rows of its keys whole, ends in
the same table as one pass that keeps, per key, the row of the newest run holding it, falling back
to the stored row. That law lets a backlog of runs load with one shuffle on ``quote_key`` instead
of one merge per run. The per-run reports (counts, revisions) use windows over each key's runs,
whose size is bounded by the number of runs, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.schema import HISTORY_COLUMNS

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def newest_per_key(typed: DataFrame, tiebreak: str | None = None) -> DataFrame:
    """One row per quote_key: the row of the greatest ``extracted_at`` (then ``tiebreak``)."""
    order = [F.col("extracted_at").desc_nulls_last()] + ([F.col(tiebreak).desc_nulls_last()] if tiebreak else [])
    newest = F.row_number().over(Window.partitionBy("quote_key").orderBy(*order))
    # dealt out first, since sorting rows to drop some before the shuffle costs more than it saves: runs lie apart
    return typed.repartition("quote_key").withColumn("__nth", newest).where("__nth = 1").select(*HISTORY_COLUMNS)


def retained(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History rows whose key is not in the batch, unchanged."""
    return history.join(batch.select("quote_key"), "quote_key", "left_anti")


def upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace history rows with their key whole; new keys are added."""
    return retained(history, batch).select(*HISTORY_COLUMNS).unionByName(batch.select(*HISTORY_COLUMNS))


def apply_runs(history: DataFrame, typed: DataFrame) -> DataFrame:
    """History after applying every run of ``typed`` in ``run_at`` (= extracted_at) order."""
    return upsert(history, newest_per_key(typed))


def upsert_summary(history: DataFrame, typed: DataFrame, history_rows: int) -> DataFrame:
    """Per run: history rows kept, keys replaced and added, and the size afterwards.

    A run's key is added when no earlier run and no stored row holds it. Sizes follow from
    running sums over the small per-run table (one row per run).
    """
    stored = history.select("quote_key").distinct().withColumn("__stored", F.lit(True))
    keys = typed.select("quote_key", "extracted_at").distinct()
    first_run = Window.partitionBy("quote_key")
    marked = (
        keys.withColumn("__first", F.min("extracted_at").over(first_run))
        .join(stored, "quote_key", "left")
        .withColumn(
            "__added",
            (F.col("__stored").isNull() & (F.col("extracted_at") == F.col("__first"))).cast("bigint"),
        )
    )
    per_run = marked.groupBy(F.col("extracted_at").alias("run_at")).agg(
        F.count(F.lit(1)).alias("__keys"), F.sum("__added").alias("added")
    )
    before = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    size_before = F.lit(history_rows) + F.coalesce(F.sum("added").over(before), F.lit(0))
    out = per_run.withColumn("__before", size_before)
    return out.select(
        "run_at",
        (F.col("__before") - (F.col("__keys") - F.col("added"))).cast("bigint").alias("kept"),
        (F.col("__keys") - F.col("added")).cast("bigint").alias("replaced"),
        F.col("added").cast("bigint"),
        (F.col("__before") + F.col("added")).cast("bigint").alias("rows_after"),
    )


def bar_revisions(history: DataFrame, typed: DataFrame) -> DataFrame:
    """Per run and replaced key, old and new values when any typed value changed."""
    cols = ["quote_key", *VALUE_COLUMNS, "extracted_at"]
    versions = history.select(*cols, F.lit(0).alias("__from_run")).unionByName(
        typed.select(*cols, F.lit(1).alias("__from_run"))
    )
    w = Window.partitionBy("quote_key").orderBy("__from_run", "extracted_at")
    prev = {c: F.lag(c).over(w) for c in (*VALUE_COLUMNS, "extracted_at", "__from_run")}
    with_prev = versions.select(
        "*", *[e.alias(f"__old_{c}") for c, e in prev.items()]
    )
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    return with_prev.where(
        (F.col("__from_run") == 1) & F.col("__old___from_run").isNotNull() & changed
    ).select(
        F.col("extracted_at").alias("run_at"),
        "quote_key",
        F.col("__old_close").alias("old_close"),
        F.col("close").alias("new_close"),
        F.col("__old_volume").alias("old_volume"),
        F.col("volume").alias("new_volume"),
        F.col("__old_extracted_at").alias("old_extracted_at"),
    )
