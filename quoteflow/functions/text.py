"""Text expressions: blank cleaning, symbols as listed, and the composite history key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Null for null, empty or white-space-only text; any other text unchanged."""
    return F.when(F.regexp_like(c, F.lit(r"^\s*$")), F.lit(None)).otherwise(c)


def quote_key(symbol: Column, date_text: Column) -> Column:
    """Symbol followed by the date text with no separator; null when either is null."""
    return F.concat(symbol, date_text)


def listed_form(symbol: Column) -> Column:
    """A symbol as company lists spell it: in capitals, without outer white space."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))
