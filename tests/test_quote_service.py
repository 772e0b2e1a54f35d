"""Requests to the quote service, with made-up and with recorded replies."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import bruteforce as BF
from table_rows import assert_same_rows, norm, rows_of_spark
from quoteflow.plans import extract as X
from quoteflow.plans.fetching import fetch_and_load, fetch_quotes_replay, replay
from quoteflow.sources import payloads as P
from quoteflow.sources.quote_service import fetch_quotes, http_get, http_service, land, quote_requests
from quoteflow.sources.tables import read_table

RUN_AT = datetime(2024, 7, 5, 20)


@pytest.fixture(scope="module")
def service(spark):
    spark.sparkContext.addPyFile(str(Path(__file__).with_name("fake_quote_service.py")))
    from fake_quote_service import reply

    return http_service("", {"interval": "1day", "outputsize": "4"}, at_once=2, get=reply)


def test_usable_replies_land_and_failures_are_reported(spark, service, tmp_path):
    symbols = [f"S{i:02d}" for i in range(7)] + ["FAIL"]
    fetched = fetch_quotes(quote_requests(spark, symbols, RUN_AT, chunk_size=3), service, pause_s=0)
    rows = {r.chunk: r for r in fetched.collect()}
    assert {c: (r.outcome, r.tries, r.status) for c, r in rows.items()} == {
        0: ("landed", 1, 200), 1: ("landed", 1, 200), 2: ("failed", 6, 503)}
    assert rows[2].body is None and rows[2].landed_at is None and rows[2].symbols == "S06,FAIL"
    land(fetched, f"{tmp_path}/landing")
    landed = spark.read.parquet(f"{tmp_path}/landing")
    assert landed.select("run_at").distinct().first()[0] == RUN_AT
    bars = X.payload_bars(landed)
    assert bars.count() == 6 * 4 and bars.select("symbol").distinct().count() == 6


def test_unreachable_service_gives_no_reply():
    assert http_get("file:///nowhere", {}) == (None, None)


def test_recorded_requests_follow_their_attempts(spark, smoke_dir):
    replies = read_table(spark, smoke_dir, "quote_replies")
    as_payloads = replies.select(
        (F.col("request_id") * 1000 + F.col("attempt")).alias("payload_id"), "run_at", F.col("replied_at").alias("landed_at"), "chunk", "body")
    valid = {r.payload_id for r in P.classify_payloads(P.parse_payloads(as_payloads)).filter("valid").collect()}
    attempts = defaultdict(dict)
    for r in replies.collect():
        attempts[r.request_id][r.attempt] = r
    want = {}
    for request, made in attempts.items():
        first = made[min(made)]
        for tries, attempt in enumerate(sorted(made)[:6], 1):
            r = made[attempt]
            usable = r.status == 200 and request * 1000 + attempt in valid
            if usable:
                break
        symbols = ",".join(s for s in first.symbols if s is not None)
        reply = ("landed", r.status, r.replied_at, r.body) if usable else ("failed", r.status, None, None)
        want[request] = (first.run_at, first.chunk, symbols, tries, *reply)
    got = fetch_quotes_replay(spark, smoke_dir).collect()
    assert len(got) == len(want)
    assert {r.request_id: (r.run_at, r.chunk, r.symbols, r.tries, r.outcome, r.status, r.landed_at, r.body) for r in got} == want
    assert {r.outcome for r in got} == {"landed", "failed"}


def test_a_very_long_text_does_not_hide_the_bars(spark):
    """A made-up body with one long text, whole and cut short."""
    some = F.col("id") >= 0  # keeps the text out of the query plan
    body = F.concat(F.lit('{"A": {"note": "'), F.repeat(F.when(some, "x"), 17 << 20), F.lit('", "values": [{"close": "1"}'))
    rows = spark.range(0, 2, 1, 1).select(
        F.col("id").alias("payload_id"), F.lit(RUN_AT).alias("run_at"), F.lit(RUN_AT).alias("landed_at"), F.lit(0).alias("chunk"),
        F.concat(body, F.when(F.col("id") == 0, "]}}").otherwise("]}")).alias("body"))
    found = {r.payload_id: (r.reason, r.bars) for r in P.classify_payloads(P.parse_payloads(rows)).collect()}
    assert found == {0: (None, 1), 1: ("not_json", None)}


def test_landed_replies_are_loaded(spark, smoke_dir, tmp_path):
    fetched = {r.request_id: r for r in replay(read_table(spark, smoke_dir, "quote_replies"), f"{tmp_path}/landing").where("outcome = 'landed'").collect()}
    landed = spark.read.parquet(f"{tmp_path}/landing")
    assert {(r.payload_id, r.run_at, r.landed_at, r.chunk, r.body) for r in landed.collect()} == {
        (i, r.run_at, r.landed_at, r.chunk, r.body) for i, r in fetched.items()}
    pq.write_table(landed.toArrow(), tmp_path / "quote_payloads.parquet")
    state = BF.load(BF.table(smoke_dir, "quote_history"), BF.extract(BF.payload_bars(str(tmp_path)), BF.watched(smoke_dir)))
    got = fetch_and_load(spark, smoke_dir)
    assert_same_rows(rows_of_spark(got), Counter(tuple(norm(r.get(c)) for c in got.columns) for r in state.values()))
