"""Which response bodies are usable, whatever their size. All bodies are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quoteflow import schema
from quoteflow.sources import payloads as P

RUN = datetime(2024, 7, 4, 20)
BAR = '{"datetime": "2024-07-04", "close": "1.50"}'


def parsed(spark, *bodies, filler=1):
    """Parsed bodies, with ``@`` in them replaced by a text of ``filler`` characters; one task holds one at a time."""
    rows = [(i, RUN, RUN, 0, body) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, schema.QUOTE_PAYLOADS).coalesce(1)
    text = F.repeat(F.when(F.col("chunk") == 0, "x"), filler)  # not a constant, which the planner would work out
    return P.parse_payloads(payloads.withColumn("body", F.replace("body", F.lit("@"), text)))


@pytest.mark.parametrize("filler", [1, 17 << 20])
def test_one_rule_at_every_size(spark, filler):
    meta = '"meta": "@"'
    usable = {f'{{"A": {{{meta}, "values": [{BAR}]}}}}': "1.50", f'{{"A": {{{meta}}}, "A": {{"values": [{{"close": "1", "close": "2"}}]}}}}': "2"}
    after = [" xx", ' {"B": {}}', ', {"B": {}}', '] [{"B": {}}', ', "B": {}']
    not_json = [f'{{"A": {{{meta}}}', *(f'{{"A": {{{meta}}}}}{text}' for text in after)]
    for body, close in usable.items():
        [bar] = P.flatten_payloads(parsed(spark, body, filler=filler), dedupe=False).collect()
        assert (bar.symbol, bar.bar_pos, bar.close) == ("A", 0, close)
    for reason, bodies in {"not_json": not_json, "not_keyed_by_symbol": [f'{{"code": 429, {meta}}}', '{"A": "{@}"}']}.items():
        for body in bodies:
            assert parsed(spark, body, filler=filler).select("reason").first()[0] == reason


def test_odd_bodies(spark):
    found = parsed(
        spark, "", "null", "[1]", "1", '{"A": null}', "{}", "{'A': {}}", '{"A": {"values": 3}, "B": {"values": null}, "C": {}}',
        '{"A": {"values": [{"close": "1"}, null, 3]}, "B": {"values": [{"close": {"a": 1}}]}}', ' {"a\\"b": {"values": []}} \n',
    )
    rows = [(r.reason, r.entries and {k: v["values"] and [b and b.close for b in v["values"]] for k, v in r.entries.items()}) for r in found.orderBy("payload_id").collect()]
    assert rows == [
        *[("not_json", None)] * 4, ("not_keyed_by_symbol", None), (None, {}), ("not_json", None), (None, {"A": None, "B": None, "C": None}),
        (None, {"A": ["1", None, None], "B": ['{"a":1}']}), (None, {'a"b': []}),
    ]
    rejects = {(r.payload_id, r.symbol) for r in P.payload_rejects(found).where("reason = 'no_values'").collect()}
    assert rejects == {(7, "A"), (7, "B"), (7, "C")}
    assert P.flatten_payloads(found).count() == 4
