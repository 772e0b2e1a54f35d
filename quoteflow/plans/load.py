"""Loading typed runs into the history table by keyed upsert, with rejects kept apart.

A load classifies every distinct bar of its runs once (persisted, since the rejects and the
staging both read it), quarantines the rejects per run, stages the typed rows per run, merges the
newest staged row per key into just the history months those keys live in, publishes them, and
only then drops the runs' staging and records the last applied run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.text import quote_key
from quoteflow.operators.bars import FEED_ORDER, PAYLOAD_ORDER, RUN_KEY, resolve_bars
from quoteflow.operators.upsert import newest_per_key
from quoteflow.plans.extract import classified_bars, feed_bars, payload_bars
from quoteflow.schema import BAR_FIELDS, HISTORY_COLUMNS
from quoteflow.session import written
from quoteflow.sinks.tables import Warehouse, run_partition


@dataclass(frozen=True)
class Source:
    """Classified bars of one source and the columns naming a bar's delivery unit and position."""

    bars: DataFrame
    name: str
    unit: str
    position: str
    chunk: str | None = None


def reject_rows(src: Source) -> DataFrame:
    """Rejected bars in the quarantine layout, fields as raw text."""
    chunk = F.col(src.chunk) if src.chunk else F.lit(None)
    return src.bars.where(F.col("reason").isNotNull()).select(
        F.lit(src.name).alias("source"),
        F.col(src.unit).cast("bigint").alias("unit_id"),
        chunk.cast("int").alias("chunk"),
        F.col(src.position).cast("int").alias("position"),
        "symbol",
        *[F.col(f"raw_{f}").alias(f) for f in BAR_FIELDS],
        "reason",
        "run_at",
    )


def needed(src: Source) -> DataFrame:
    """What a load takes from the classified bars: of bars that load the typed columns only, of rejects their text too."""
    texts = [F.when(F.col("reason").isNotNull(), F.col(f"raw_{f}")).alias(f"raw_{f}") for f in BAR_FIELDS]
    places = dict.fromkeys(c for c in (src.unit, src.position, src.chunk) if c)
    return src.bars.select(*HISTORY_COLUMNS, "run_at", *places, *texts, "reason")


def typed_rows(classified: DataFrame) -> DataFrame:
    """Rows that convert, in history column order."""
    return classified.where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)


def open_warehouse(wh: Warehouse, seed: DataFrame | None) -> Warehouse:
    """Create the warehouse tables if absent and fill an empty history from ``seed``."""
    wh.ensure_tables()
    if seed is not None:
        wh.import_history(seed.select(*HISTORY_COLUMNS))
    return wh


@dataclass(frozen=True)
class Landing:
    """How a stream's rows become bars: the bars' order of arrival, and the columns naming their place."""

    name: str
    raw: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    unit: str
    position: str
    chunk: str | None = None


PAYLOADS = Landing("payload", payload_bars, PAYLOAD_ORDER, "payload_id", "bar_pos", "chunk")
FEED = Landing("feed", feed_bars, FEED_ORDER, "file_id", "line_no")


def landed_rows(src: Source, order: Sequence[str]) -> DataFrame:
    """The bar that stands for each key in what has landed of a run, with its place, its text and why it doesn't load, if so."""
    c = src.bars.where((F.col("key_rank") == 1) & F.col("quote_key").isNotNull() & F.col("trade_date").isNotNull())
    keys = ("quote_key", "trade_date", "extracted_at")
    # texts of bars that don't load may be wider than their columns
    fields = [F.col(f) if f in keys else F.when(F.col("reason").isNull(), F.col(f)).alias(f) for f in HISTORY_COLUMNS]
    return c.select(
        *fields, F.lit(src.name).alias("source"), F.array(*(F.col(o).cast("bigint") for o in order)).alias("arrival"),
        F.array("symbol", *(f"raw_{f}" for f in BAR_FIELDS)).alias("raw"), "reason",
    )


def load_landed(wh: Warehouse, landing: Landing, rows: DataFrame, dim: DataFrame, dim_rows: int | None) -> None:
    """Apply a stream's micro-batch to the history and to the rejects of its runs.

    Every distinct bar of a run is in the history table, if it stands for its key, or else among the rejects. So those of
    the micro-batch's keys are taken back from there and judged together with the new ones. Rejects are written
    first: a micro-batch that is cut off and replayed finds all bars again.
    """
    run, order = ("run_at", "symbol", *BAR_FIELDS), landing.order
    fresh = written(landing.raw(rows).select(*run, *order), "landed_bars")
    keys = fresh.select(*(F.col(c).alias(f"key_{c}") for c in RUN_KEY))
    touched = [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in RUN_KEY]
    runs = fresh.select("run_at").distinct()
    rejected = written(wh.read_rejects().where(F.col("source") == landing.name).join(runs, "run_at", "left_semi"), "landed_rejects")
    places = {landing.unit: "unit_id", landing.position: "position"} | ({landing.chunk: "chunk"} if landing.chunk else {})
    stored = wh.landed(fresh.select(quote_key(F.col("symbol"), F.col("datetime")).alias("quote_key"), F.col("run_at").alias("extracted_at")), landing.name)
    known = [
        rejected.join(keys, touched, "left_semi").select(*run, *(F.col(places[o]).alias(o) for o in order)),
        stored.select(F.col("extracted_at").alias("run_at"), *(F.col("raw")[i].alias(c) for i, c in enumerate(run[1:])), *(F.col("arrival")[i].alias(o) for i, o in enumerate(order))),
    ]
    # written, since resolving reads them twice
    bars = resolve_bars(fresh.unionByName(written(reduce(DataFrame.unionByName, known), "known_bars")), order)
    judged = Source(written(classified_bars(bars, dim, dim_rows), "landed_judged"), landing.name, landing.unit, landing.position, landing.chunk)
    others = rejected.join(keys, touched, "left_anti")
    wh.write_rejects(reject_rows(judged).unionByName(others), runs.withColumn("source", F.lit(landing.name)))
    wh.add_landed(landed_rows(judged, order))


def load(wh: Warehouse, sources: list[Source], job: str) -> None:
    """Apply every run of the classified sources to history; per key the newest run wins.

    Runs are staged in partitions of their own and applied together: per key the row of the
    greatest run_at wins, which equals applying the runs one by one in run_at order. Bars that the
    caller has persisted stay so.
    """
    sources = [s if s.bars.storageLevel != StorageLevel.NONE else replace(s, bars=needed(s)) for s in sources]
    own = [s.bars for s in sources if s.bars.storageLevel == StorageLevel.NONE]
    for bars in own:
        bars.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # written by a job of its own, which also fills the cache: a union that reads a cache twice before it is filled may hang
        loads = F.max(F.col("reason").isNull()).alias("loads")
        held = reduce(DataFrame.unionByName, (
            written(s.bars.groupBy("run_at").agg(loads).withColumn("source", F.lit(s.name)), "loaded_runs") for s in sources
        ))
        wh.write_rejects(reduce(DataFrame.unionByName, map(reject_rows, sources)), held.select("run_at", "source"))
        typed = reduce(DataFrame.unionByName, (typed_rows(s.bars) for s in sources))
        wh.stage(typed)
        runs = held.where("loads").select("run_at").distinct()
        staged = wh.read_staging(runs)
        parts = [r[0] for r in runs.select(run_partition(F.col("run_at"))).distinct().collect()]
        wh.publish(newest_per_key(staged), staged)
        wh.drop_staging(parts)
        last = runs.agg(F.max("run_at")).collect()[0][0]
        if last is not None:
            wh.record_progress(job, last)
    finally:
        for bars in own:
            bars.unpersist()


def resume(wh: Warehouse, runs: DataFrame, source: Callable[[DataFrame], Source], job: str) -> None:
    """Apply the runs after the last one that ``job`` recorded, all of them without a record."""
    wh.recover()
    last = wh.last_run(job)
    load(wh, [source(runs if last is None else runs.where(F.col("run_at") > F.lit(last).cast("timestamp_ntz")))], job)
