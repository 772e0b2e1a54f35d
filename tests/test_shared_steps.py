"""Steps that all loads and reviews share do their work once."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteflow.operators.bars import FEED_ORDER, resolve_bars
from quoteflow.plans import extract as X
from quoteflow.plans.history import feed_source
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.load import needed, typed_rows
from quoteflow.plans.reviews import reconcile_sources
from quoteflow.schema import PRICE_FIELDS

COLUMNS = "file_id, line_no, run_at, symbol, datetime, open, high, low, close, volume"


def test_bars_are_resolved_in_one_shuffle(spark):
    run = "TIMESTAMP_NTZ'2024-07-01 18:00:00'"
    lines = [(2, 0, "'A'", "'5'"), (1, 3, "'A'", "'6'"), (1, 4, "'A'", "'5'"), (1, 5, "NULL", "'5'"), (1, 5, "NULL", "'5'")]  # made up
    values = ", ".join(f"({f}L, {n}, {run}, 'S', {day}, NULL, '1', '1', {close}, '9')" for f, n, day, close in lines)
    raw = spark.sql(f"SELECT * FROM VALUES {values} AS t({COLUMNS})")
    bars = resolve_bars(raw, FEED_ORDER)
    got = {(r.datetime, r.close, r.file_id, r.line_no, r.key_rank, r.dropped) for r in bars.collect()}
    assert got == {("A", "6", 1, 3, 1, 1), ("A", "5", 1, 4, 2, 1), (None, "5", 1, 5, 1, 0)}
    assert bars._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0


def test_a_load_keeps_texts_of_rejects_only(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    bars = needed(feed_source(inp.feed, inp.master, inp.watchlist))
    loads, text = F.col("reason").isNull(), F.col("raw_close").isNotNull()
    assert bars.agg(F.count_if(loads & text), F.count_if(~loads & text) > 0, F.count_if(loads) > 0).first() == (0, True, True)


def test_prices_are_read_once(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    loaded = typed_rows(X.classified_feed_bars(inp.feed, inp.master, inp.watchlist))
    # the responses' bars are stored before they are compared, so only those of the feed are left to read
    for df in (loaded, reconcile_sources(spark, smoke_dir)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("as decimal(12,3)") == len(PRICE_FIELDS)
