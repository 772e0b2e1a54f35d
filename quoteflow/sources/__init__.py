"""Scans of the landed inputs, each with an explicit schema."""

from quoteflow.sources.tables import read_table
from quoteflow.sources.payloads import (
    classify_payloads,
    flatten_payloads,
    parse_payloads,
    payload_rejects,
)
from quoteflow.sources.feed import feed_lines
from quoteflow.sources.companies import (
    check_watchlist,
    duplicate_company_symbols,
    read_companies,
    read_company_csv,
    unknown_watchlist_symbols,
    watched_companies,
)
from quoteflow.sources.rules import read_rules, read_rules_file

__all__ = [
    "check_watchlist",
    "classify_payloads",
    "duplicate_company_symbols",
    "feed_lines",
    "flatten_payloads",
    "parse_payloads",
    "payload_rejects",
    "read_companies",
    "read_company_csv",
    "read_rules",
    "read_rules_file",
    "read_table",
    "unknown_watchlist_symbols",
    "watched_companies",
]
