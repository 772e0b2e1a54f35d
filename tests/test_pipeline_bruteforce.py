"""Extraction and loads on whole small tables, compared with the row-by-row statement of the rules."""

from __future__ import annotations

import pytest

import bruteforce as BF
from table_rows import assert_same_rows, data_dir, norm, rows_of_spark
from collections import Counter
from quoteflow.plans import extraction, history

HISTORY_COLUMNS = ["quote_key", "trade_date", "symbol", "company", "sector", "industry",
                   "open", "high", "low", "close", "volume", "extracted_at"]


def checked(tables, job, spark):
    """Run ``job``; when the watchlist fails the company check, expect it to fail naming them."""
    problems = BF.watchlist_problems(tables)
    if problems:
        with pytest.raises(ValueError) as err:
            job(spark, tables).collect()
        for s in problems[:5]:
            assert s in str(err.value)
        return None
    return job(spark, tables)


def counter(rows, cols):
    return Counter(tuple(norm(r.get(c)) for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_extract_batch(spark, folder):
    tables = str(data_dir() / folder)
    got = checked(tables, extraction.extract_batch, spark)
    if got is None:
        return
    want = BF.extract(BF.payload_bars(tables), BF.watched(tables))
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_extract_feed_batch(spark, folder):
    tables = str(data_dir() / folder)
    got = checked(tables, extraction.extract_feed_batch, spark)
    if got is None:
        return
    want = BF.extract(BF.feed_bars(tables), BF.watched(tables))
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


def _history(tables):
    return BF.table(tables, "quote_history")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_history(spark, folder):
    tables = str(data_dir() / folder)
    got = checked(tables, history.load_history, spark)
    if got is None:
        return
    state = BF.load(_history(tables), BF.extract(BF.payload_bars(tables), BF.watched(tables)))
    assert_same_rows(rows_of_spark(got, HISTORY_COLUMNS), counter(state.values(), HISTORY_COLUMNS))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_feed_history(spark, folder):
    tables = str(data_dir() / folder)
    got = checked(tables, history.load_feed_history, spark)
    if got is None:
        return
    state = BF.load(_history(tables), BF.extract(BF.feed_bars(tables), BF.watched(tables)))
    assert_same_rows(rows_of_spark(got, HISTORY_COLUMNS), counter(state.values(), HISTORY_COLUMNS))


def test_load_all_sources(spark, smoke_dir):
    companies = BF.watched(smoke_dir)
    rows = BF.extract(BF.payload_bars(smoke_dir), companies) + BF.extract(BF.feed_bars(smoke_dir), companies)
    state = BF.load(_history(smoke_dir), rows)
    got = history.load_all_sources(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got, HISTORY_COLUMNS), counter(state.values(), HISTORY_COLUMNS))
