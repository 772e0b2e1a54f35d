"""Typing of raw bar text into the declared history types.

The rules are strict so that a value loads only when its text is unambiguous:

* a date is a real calendar date written ``yyyy-MM-dd``;
* a price is null or a plain decimal (optional sign, digits, optional fraction, no exponent,
  no spaces), rounded half-up (away from zero) to cents, with magnitude below 10^8;
* a volume is null or an integer in the 32-bit signed range.

Half-up rounding to two decimals depends only on the third fractional digit, so the fraction is
cut to three digits before the decimal cast; no digit string is ever read as a float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.schema import PRICE

# ``\\z`` is the end of the text; ``$`` would also match before a final line break.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal; the group leaves out all but three fractional digits.
PRICE_PATTERN = r"^([+-]?[0-9]++(?:\.[0-9]{1,3})?+)[0-9]*+\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A finite number as a person would write it, for reading closes unrounded.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_date(text: Column) -> Column:
    """The date of ``yyyy-MM-dd`` text naming a real calendar day, else null."""
    return F.when(F.regexp_like(text, F.lit(DATE_PATTERN)), text.try_cast("date"))


def is_real_date(text: Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    return F.coalesce(parse_date(text).isNotNull(), F.lit(False))


def cents(text: Column) -> Column:
    """The price text rounded half-up to cents as decimal(10,2); null when it does not convert.

    The type holds magnitudes below 10^8 only. One pattern both checks the text and cuts its fraction, so each text is read once.
    """
    head = F.regexp_extract(text, PRICE_PATTERN, 1)
    return F.round(head.try_cast("decimal(12,3)"), 2).try_cast(PRICE)


def is_plain_decimal(text: Column) -> Column:
    """True when the price text is null or converts to cents under the rules above."""
    return text.isNull() | F.coalesce(cents(text).isNotNull(), F.lit(False))


def volume_int(text: Column) -> Column:
    """The volume text as a 32-bit integer; null when it does not convert."""
    return F.when(F.regexp_like(text, F.lit(INTEGER_PATTERN)), text.try_cast("int"))


def is_volume(text: Column) -> Column:
    """True when the volume text is null or converts to a 32-bit integer."""
    return text.isNull() | F.coalesce(volume_int(text).isNotNull(), F.lit(False))


def as_double(text: Column) -> Column:
    """The close text read unrounded as a double; null for null, NaN or unreadable text."""
    d = F.when(F.regexp_like(text, F.lit(NUMBER_PATTERN)), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(d), d)
