"""Alert message templates.

Subjects are fixed phrases; the body names the symbol, the close and both limits. Numbers are
printed in plain decimal notation (never scientific), and a missing limit prints as ``none``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BELOW_SUBJECT = "%s is below its minimum"
ABOVE_SUBJECT = "%s is above its maximum"
BODY = "%s closed at %s; limits are %s to %s"


def plain_number(x: Column) -> Column:
    """A double printed without exponent, trailing zeros dropped; ``none`` for null."""
    text = x.try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(x.isNull(), F.lit("none")).otherwise(F.coalesce(trimmed, x.cast("string")))


def alert_subject(symbol: Column, status: Column) -> Column:
    return (
        F.when(status == "below", F.format_string(BELOW_SUBJECT, symbol))
        .when(status == "above", F.format_string(ABOVE_SUBJECT, symbol))
    )


def alert_body(symbol: Column, close: Column, lo: Column, hi: Column) -> Column:
    return F.format_string(BODY, symbol, plain_number(close), plain_number(lo), plain_number(hi))
