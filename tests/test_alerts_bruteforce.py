"""Band checks, alerts and bar de-duplication compared with the row-by-row statement of the rules."""

from __future__ import annotations

from collections import Counter

import pytest

import bruteforce as BF
from table_rows import assert_same_rows, data_dir, norm, rows_of_spark
from quoteflow.plans import extraction, inspection


def counter(rows, cols):
    return Counter(tuple(norm(r.get(c)) for c in cols) for r in rows)


def _status(tables):
    extracted = BF.extract(BF.payload_bars(tables), {})
    return BF.band_status(extracted, BF.table(tables, "price_bands"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_distinct_bars(spark, folder):
    tables = str(data_dir() / folder)
    got = extraction.distinct_bars(spark, tables)
    want = BF.distinct_bars(BF.payload_bars(tables))
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


def test_missing_symbols(spark, smoke_dir):
    got = inspection.missing_symbols(spark, smoke_dir)
    present = {(r["run_at"], r["symbol"]) for r in BF.extract(BF.payload_bars(smoke_dir), {})}
    runs = {r["run_at"] for r in BF.table(smoke_dir, "quote_payloads")}
    listed = {r["symbol"] for r in BF.table(smoke_dir, "watchlist")}
    want = [dict(run_at=run, symbol=s) for run in runs for s in listed if (run, s) not in present]
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))
