"""Trends per symbol and sector, against SQL and on made-up histories."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from quoteflow import schema
from quoteflow.plans import history as H
from quoteflow.plans import trends
from table_rows import assert_same_rows, rows_of_spark, rows_of_sql


def days(spark, closes, symbol="AAA", first=date(2024, 1, 1)):
    rows = []
    for i, close in enumerate(closes):
        day, value = first + timedelta(i), None if close is None else Decimal(close)
        rows.append((f"{symbol}{day}", day, symbol, None, None, None, None, value, value, value, None, None))
    return spark.createDataFrame(rows, schema.HISTORY)


def test_sector_performance(spark, small_dir, smoke_dir, odd_dir):
    for tables in (smoke_dir, small_dir):
        got = trends.sector_performance(spark, tables)
        assert_same_rows(rows_of_spark(got), rows_of_sql(tables, trends.SECTOR_PERFORMANCE_SQL, got.columns))
    with pytest.raises(ValueError, match="company check"):
        trends.sector_performance(spark, odd_dir)


def test_months_without_a_change(spark):
    companies = spark.createDataFrame([("A", "a", "S", None), ("B", "b", "S", "I"), ("C", "c", "S", "I")], "symbol string, company string, sector string, industry string")
    month = {1: date(2024, 1, 31), 2: date(2024, 2, 29), 3: date(2024, 3, 31), 4: date(2024, 4, 30)}
    stored = [("A", 1, 10), ("A", 2, 11), ("A", 4, 20), ("B", 1, 0), ("B", 2, 5), ("B", 3, 4), ("C", 2, 10), ("C", 3, 10), ("D", 2, 1), ("D", 3, 2)]
    rows = None
    for symbol, m, close in stored:
        row = days(spark, [close], symbol, month[m])
        rows = row if rows is None else rows.union(row)
    got = {(r.month.month, r.level, r.industry): (r.symbols, r.rising, r.falling, round(r.mean_pct, 6), round(r.median_pct, 6)) for r in trends.sector_months(rows, companies).collect()}
    assert got == {
        (2, "sector", None): (1, 1, 0, 10, 10), (2, "industry", None): (1, 1, 0, 10, 10),
        (3, "sector", None): (2, 0, 1, -10, -10), (3, "industry", "I"): (2, 0, 1, -10, -10),
    }


def test_spells(spark):
    bands = spark.createDataFrame([("AAA", 10.0, 20.0), ("BBB", 1.0, None)], "symbol string, min_price double, max_price double")
    rows = days(spark, [9, 8, None, 8, 21, 22, 22, 10, 20, 5]).union(days(spark, [1, "0.5", 3], "BBB"))
    got = sorted((r.symbol, r.first_day.day, r.last_day.day, r.status, r.days, float(r.extreme_close), r.extreme_day.day, r.ongoing) for r in trends.spells(rows, bands).collect())
    assert got == [
        ("AAA", 1, 4, "below", 3, 8, 2, False), ("AAA", 5, 7, "above", 3, 22, 6, False), ("AAA", 10, 10, "below", 1, 5, 10, True),
        ("BBB", 2, 2, "below", 1, 0.5, 2, False),
    ]


def test_spells_add_up_to_breach_counts(spark, small_dir):
    spelled = {r[0]: r[1] for r in trends.breach_spells(spark, small_dir).groupBy("symbol").sum("days").collect()}
    counted = {r.symbol: r.below_days + r.above_days for r in H.breach_counts(spark, small_dir).collect()}
    assert spelled and spelled == {s: n for s, n in counted.items() if n}


def test_long_trends(spark):
    closes = [(i * 7919) % 1000 for i in range(700)]
    got = sorted(trends.trends(days(spark, closes)).collect(), key=lambda r: r.trade_date)
    for i, r in enumerate(got):
        before = closes[i - 1] if i else 0
        assert r.change_pct == (pytest.approx(100 * (closes[i] - before) / before) if before else None)
        for n, found in ((20, r.avg_20), (200, r.avg_200)):
            assert found == (pytest.approx(sum(closes[i + 1 - n : i + 1]) / n) if i + 1 >= n else None)
        year = closes[max(0, i - 259) : i + 1]
        assert (r.high_260, r.low_260) == (max(year), min(year))


def test_trends_shuffle_once(spark, smoke_dir):
    plan = trends.trends(spark.read.schema(schema.HISTORY).parquet(f"{smoke_dir}/quote_history.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
