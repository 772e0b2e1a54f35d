"""Upkeep of the history: continuing an interrupted load, renewing company attributes, withdrawing runs, repairing symbols.

Each job takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.text import listed_form, quote_key
from quoteflow.operators.upsert import newest_per_key
from quoteflow.plans import extract as X
from quoteflow.plans.history import AS_OF_CUTOFF, feed_source, payload_source
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.load import Source, load, open_warehouse, reject_rows, resume, typed_rows
from quoteflow.schema import HISTORY_COLUMNS, MAX_LENGTHS
from quoteflow.session import written
from quoteflow.sinks.tables import Warehouse

ATTRIBUTES = ("company", "sector", "industry")

# First and last extraction day of the runs that are withdrawn unless others are named.
FAULTY_DAYS = date(2024, 10, 7), date(2024, 10, 11)


def resume_load(spark: SparkSession, tables_dir: str, cutoff: datetime = AS_OF_CUTOFF) -> DataFrame:
    """History after a load that stopped at ``cutoff`` and one that continues from its record."""
    inp = Inputs(spark, tables_dir)

    def source(runs: DataFrame) -> Source:
        return payload_source(runs, inp.master, inp.watchlist)

    first = open_warehouse(Warehouse.fresh(spark, "resume_load"), inp.history)
    load(first, [source(inp.payloads.where(F.col("run_at") <= F.lit(cutoff).cast("timestamp_ntz")))], "load_history")
    again = open_warehouse(Warehouse(spark, first.root, first.ns), None)
    resume(again, inp.payloads, source, "load_history")
    return again.read_history()


def with_new_attributes(history: DataFrame, companies: DataFrame) -> DataFrame:
    """History rows with the attributes of ``companies`` (one row per symbol), and whether that ``changed`` them.

    Rows of other symbols keep theirs, as do those of symbols with a text that is too long for its column.
    """
    new = companies.where(~too_long()).select("symbol", F.struct(*ATTRIBUTES).alias("new"))
    renewed = {a: F.when(F.col("new").isNotNull(), F.col("new")[a]).otherwise(F.col(a)) for a in ATTRIBUTES}
    old = F.struct(*ATTRIBUTES)
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(old)
    return history.join(new, "symbol", "left").withColumns(renewed | {"changed": changed}).select(*HISTORY_COLUMNS, "changed")


def too_long() -> F.Column:
    """Whether a company has a text that is too long for the history."""
    return F.greatest(*(F.coalesce(F.length(a), F.lit(0)) - MAX_LENGTHS[a] for a in ATTRIBUTES)) > 0


def refresh_company_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with company, sector and industry as the company master has them now.

    Only months with changed rows are written again. Companies whose texts are too long are reported
    in the folder ``refused_companies`` beside the history.
    """
    inp = Inputs(spark, tables_dir)
    companies, _ = X.watched_dimension(inp.master, inp.watchlist)
    wh = open_warehouse(Warehouse.fresh(spark, "refresh_company_attributes"), inp.history)
    companies.where(too_long()).write.parquet(f"{wh.root}/refused_companies")
    changed = with_new_attributes(inp.history, companies).where("changed")
    wh.publish(changed)
    return wh.read_history().join(changed.select("quote_key", "changed"), "quote_key", "left").select(
        *HISTORY_COLUMNS, F.coalesce("changed", F.lit(False)).alias("changed")
    )


def withdraw(wh: Warehouse, source: Source, before: DataFrame, first: date, last: date) -> None:
    """Take the runs of ``source`` extracted from ``first`` to ``last`` back out of the history.

    A row that such a run wrote gives way to that of the newest other run holding its key, else to the one in ``before``,
    the history as it was before any load; without either it goes. Only the months of such rows are written again. The
    runs' rejects go too, so that the tables are as if the runs had never landed.
    """
    gone = F.to_date("extracted_at").between(F.lit(first), F.lit(last))
    typed = typed_rows(source.bars)
    standing = wh.read_history().where(gone).select("quote_key", "extracted_at")
    keys = written(standing.join(typed, ["quote_key", "extracted_at"], "left_semi").select("quote_key"), "withdrawn_keys")
    restored = written(newest_per_key(typed.where(~gone).join(keys, "quote_key", "left_semi")), "restored_rows")
    former = before.join(keys, "quote_key", "left_semi").join(restored, "quote_key", "left_anti")
    wh.publish(restored, keys, former)
    runs = source.bars.where(F.to_date("run_at").between(F.lit(first), F.lit(last))).select("run_at", F.lit(source.name).alias("source"))
    wh.write_rejects(reject_rows(source).limit(0), runs.distinct())


def withdraw_runs(spark: SparkSession, tables_dir: str, first: date = FAULTY_DAYS[0], last: date = FAULTY_DAYS[1]) -> DataFrame:
    """The history after all runs of the quote responses were loaded and those of some days withdrawn."""
    inp = Inputs(spark, tables_dir)
    source = payload_source(inp.payloads, inp.master, inp.watchlist)
    source.bars.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh = open_warehouse(Warehouse.fresh(spark, "withdraw_runs"), inp.history)
        load(wh, [source], "load_history")
        withdraw(wh, source, inp.history, first, last)
    finally:
        source.bars.unpersist()
    return wh.read_history()


def moved_rows(history: DataFrame, master: DataFrame, companies: DataFrame) -> DataFrame:
    """Dated rows of misspelt symbols as they are under the listed one, with ``old_key`` and ``moved_from``.

    A symbol is misspelt if no company has it, but one has its :func:`listed_form`. Attributes are those of
    ``companies``, or null if it lacks the symbol or has a text that is too long.
    """
    listed = master.select("symbol").distinct()
    dated = history.where("trade_date IS NOT NULL")
    names = dated.select("symbol").distinct().join(listed, "symbol", "left_anti").withColumn("listed", listed_form(F.col("symbol")))
    names = names.join(listed.toDF("listed"), "listed")
    moved = dated.drop(*ATTRIBUTES).join(names, "symbol").withColumnsRenamed({"quote_key": "old_key", "symbol": "moved_from", "listed": "symbol"})
    keyed = moved.withColumn("quote_key", quote_key(F.col("symbol"), F.date_format("trade_date", "yyyy-MM-dd")))
    return keyed.join(companies.where(~too_long()), "symbol", "left").select(*HISTORY_COLUMNS, "old_key", "moved_from")


def repair(wh: Warehouse, master: DataFrame, companies: DataFrame) -> DataFrame:
    """Move rows of misspelt symbols to the listed one; returns ``quote_key`` and ``moved_from`` of those that stay.

    Of rows that then share a key the newest stays, if equally new one that didn't move, then the smallest old key.
    """
    history = wh.read_history()
    moved = written(moved_rows(history, master, companies), "moved_rows")
    present = history.join(moved, "quote_key", "left_semi").join(moved.select(F.col("old_key").alias("quote_key")), "quote_key", "left_anti")
    rivals = moved.unionByName(present.withColumns({"old_key": F.col("quote_key"), "moved_from": F.lit(None).cast("string")}))
    order = F.col("extracted_at").desc_nulls_last(), F.col("moved_from").isNotNull(), F.col("old_key")
    best = F.row_number().over(Window.partitionBy("quote_key").orderBy(*order)) == 1
    kept = written(rivals.withColumn("best", best).where("best").drop("best"), "repaired_rows")
    wh.publish(kept, kept.select("quote_key").union(moved.select("old_key")))
    return kept.where("moved_from IS NOT NULL").select("quote_key", "moved_from")


def repair_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after all runs of the bulk feed were loaded and rows of misspelt symbols moved to the listed ones."""
    inp = Inputs(spark, tables_dir)
    wh = open_warehouse(Warehouse.fresh(spark, "repair_symbols"), inp.history)
    load(wh, [feed_source(inp.feed, inp.master, inp.watchlist)], "load_feed_history")
    companies, _ = X.watched_dimension(inp.master, inp.watchlist)
    moved = repair(wh, inp.master, companies)
    return wh.read_history().join(moved, "quote_key", "left").select(*HISTORY_COLUMNS, "moved_from")
