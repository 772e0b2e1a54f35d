"""Column expressions shared by the operators; all are built-in Spark functions."""

from quoteflow.functions.parse import (
    as_double,
    cents,
    is_plain_decimal,
    is_real_date,
    parse_date,
    volume_int,
)
from quoteflow.functions.text import blank_to_null, quote_key
from quoteflow.functions.messages import alert_body, alert_subject

__all__ = [
    "alert_body",
    "alert_subject",
    "as_double",
    "blank_to_null",
    "cents",
    "is_plain_decimal",
    "is_real_date",
    "parse_date",
    "quote_key",
    "volume_int",
]
