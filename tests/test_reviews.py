"""Reviews and upkeep jobs compared with SQL and with the row-by-row statement of the rules."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import bruteforce as BF
from quoteflow.operators.history import history_gaps
from quoteflow.plans import reviews, upkeep
from quoteflow.plans.history import payload_source
from quoteflow.plans.inputs import Inputs
from quoteflow.plans.load import load, open_warehouse
from quoteflow.schema import HISTORY, HISTORY_COLUMNS
from quoteflow.sinks.tables import Warehouse
from quoteflow.functions.parse import parse_date, volume_int
from table_rows import assert_same_rows, norm, rows_of_spark, rows_of_sql


def counter(rows, cols):
    return Counter(tuple(norm(r.get(c)) for c in cols) for r in rows)


def test_period_bars(spark, smoke_dir, odd_dir):
    for tables in (smoke_dir, odd_dir):
        got = reviews.period_bars(spark, tables)
        assert_same_rows(rows_of_spark(got), rows_of_sql(tables, reviews.PERIOD_BARS_SQL, got.columns))


def test_reconcile_sources(spark, smoke_dir):
    newest = [BF.load([], BF.extract(bars(smoke_dir), {})) for bars in (BF.payload_bars, BF.feed_bars)]
    values = ("open", "high", "low", "close", "volume")
    want = []
    for key in newest[0].keys() & newest[1].keys():
        a, b = newest[0][key], newest[1][key]
        if any(a[v] != b[v] for v in values):
            row = {"quote_key": key, "symbol": a["symbol"], "trade_date": a["trade_date"]}
            row |= {"response_run_at": a["extracted_at"], "feed_run_at": b["extracted_at"]}
            want.append(row | {f"response_{v}": a[v] for v in values} | {f"feed_{v}": b[v] for v in values})
    got = reviews.reconcile_sources(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


def test_alert_review(spark, smoke_dir):
    companies = BF.watched(smoke_dir)
    responses = BF.extract(BF.payload_bars(smoke_dir), companies)
    final = BF.load(BF.table(smoke_dir, "quote_history"), responses + BF.extract(BF.feed_bars(smoke_dir), companies))
    want = []
    for r in BF.band_status(responses, BF.table(smoke_dir, "price_bands")):
        row = final.get(f"{r['symbol']}{r['latest_date']}", {"close": None})
        close, low, high = row["close"], r["min_price"], r["max_price"]
        now = "no_quote" if close is None else "below" if low is not None and close < low else "above" if high is not None and close > high else "ok"
        alerted, breached = (s in ("below", "above") for s in (r["status"], now))
        if alerted or breached:
            verdict = "confirmed" if r["status"] == now else "reversed" if alerted and breached else "false_alarm" if alerted else "missed"
            want.append(r | {"final_close": close, "final_status": now, "verdict": verdict})
    got = reviews.alert_review(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


def test_resumed_load(spark, smoke_dir):
    want = BF.load(BF.table(smoke_dir, "quote_history"), BF.extract(BF.payload_bars(smoke_dir), BF.watched(smoke_dir)))
    got = upkeep.resume_load(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got), counter(want.values(), HISTORY_COLUMNS))


def test_refresh_company_attributes(spark, smoke_dir):
    companies, fields = BF.watched(smoke_dir), ("company", "sector", "industry")
    want = []
    for r in BF.table(smoke_dir, "quote_history"):
        old = tuple(r[f] for f in fields)
        new = companies.get(r["symbol"], old)
        if any(v is not None and len(v) > BF.LIMITS[f] for f, v in zip(fields, new)):
            new = old
        want.append(r | dict(zip(fields, new)) | {"changed": new != old})
    got = upkeep.refresh_company_attributes(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


def test_gap_on_day_without_symbol(spark):
    # made-up history: the day in between is only known from a row without a symbol
    rows = spark.sql("SELECT * FROM VALUES ('A', DATE'2024-01-01'), (NULL, DATE'2024-01-02'), ('A', DATE'2024-01-03') AS t(symbol, trade_date)")
    assert [(r.symbol, r.trade_date.day) for r in history_gaps(rows).collect()] == [("A", 2)]


def test_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("100\n", "2024-01-02\n")], "volume string, day string")
    assert df.select(volume_int(df.volume), parse_date(df.day)).first() == (None, None)


def test_withdrawn_runs(spark, smoke_dir):
    first, last = upkeep.FAULTY_DAYS
    batch = BF.extract(BF.payload_bars(smoke_dir), BF.watched(smoke_dir))
    others = [r for r in batch if not first <= r["run_at"].date() <= last]
    assert len(others) < len(batch)
    want = BF.load(BF.table(smoke_dir, "quote_history"), others)
    got = upkeep.withdraw_runs(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got), counter(want.values(), HISTORY_COLUMNS))


def test_withdrawing_every_run_and_again(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    source = payload_source(inp.payloads, inp.master, inp.watchlist)
    wh = open_warehouse(Warehouse.fresh(spark, "withdraw_all"), inp.history)
    load(wh, [source], "load_history")
    for _ in range(2):
        upkeep.withdraw(wh, source, inp.history, date(2000, 1, 1), date(2100, 1, 1))
        assert_same_rows(rows_of_spark(wh.read_history()), rows_of_spark(inp.history.select(*HISTORY_COLUMNS)))
        assert wh.read_rejects().count() == 0


def test_repaired_symbols(spark, small_dir):
    companies = BF.watched(small_dir)
    listed = {r["symbol"] for r in BF.table(small_dir, "company_master")}
    loaded = BF.load(BF.table(small_dir, "quote_history"), BF.extract(BF.feed_bars(small_dir), companies))
    best = {}
    for old, r in loaded.items():
        symbol = (r["symbol"] or "").strip(" \t\n\x0b\f\r").upper()
        row = r | {"moved_from": None}
        if r["trade_date"] and r["symbol"] not in listed and symbol in listed:
            texts = companies.get(symbol, (None,) * 3)
            if any(t is not None and len(t) > BF.LIMITS[f] for f, t in zip(upkeep.ATTRIBUTES, texts)):
                texts = (None,) * 3
            row |= {"quote_key": f"{symbol}{r['trade_date']}", "symbol": symbol, "moved_from": r["symbol"]} | dict(zip(upkeep.ATTRIBUTES, texts))
        rank = (-r["extracted_at"].timestamp() if r["extracted_at"] else 0, row["moved_from"] is not None, old)
        best[row["quote_key"]] = min(best.get(row["quote_key"], (rank, row)), (rank, row), key=lambda b: b[0])
    want = [row for _, row in best.values()]
    assert len(want) < len(loaded) and any(r["moved_from"] for r in want)
    got = upkeep.repair_symbols(spark, small_dir)
    assert_same_rows(rows_of_spark(got), counter(want, got.columns))


def test_repairing_again_moves_nothing(spark):
    # made-up history: two spellings of one day, and a row without a date
    rows = [
        ("aaa2024-01-02", date(2024, 1, 2), "aaa", 1, datetime(2024, 1, 3)), (" AAA2024-01-02", date(2024, 1, 2), " AAA", 2, datetime(2024, 1, 3)),
        ("AAA2024-01-02", date(2024, 1, 2), "AAA", 3, None), ("aaa?", None, "aaa", 4, None), ("bbb2024-01-02", date(2024, 1, 2), "bbb", 5, None),
    ]
    history = spark.createDataFrame([(k, d, s, None, None, None, None, None, None, None, v, at) for k, d, s, v, at in rows], HISTORY)
    master = spark.createDataFrame([("AAA", "A", None, "x" * 101)], "symbol string, company string, sector string, industry string")
    wh = open_warehouse(Warehouse.fresh(spark, "repair_again"), history)
    for moved in (1, 0):
        assert upkeep.repair(wh, master, master).count() == moved
        assert {(r.quote_key, r.symbol, r.company, r.volume) for r in wh.read_history().collect()} == {
            ("AAA2024-01-02", "AAA", None, 2), ("aaa?", "aaa", None, 4), ("bbb2024-01-02", "bbb", None, 5)}
