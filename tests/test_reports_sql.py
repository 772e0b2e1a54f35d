"""Reports and scans compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from table_rows import assert_same_rows, rows_of_spark, rows_of_sql
from quoteflow.plans import history, inspection, trends

CASES = [
    ("read_companies", inspection.read_companies, inspection.READ_COMPANIES_SQL),
    ("watched_companies", inspection.watched_companies, inspection.WATCHED_COMPANIES_SQL),
    ("unknown_watchlist_symbols", inspection.unknown_watchlist_symbols,
     inspection.UNKNOWN_WATCHLIST_SYMBOLS_SQL),
    ("duplicate_company_symbols", inspection.duplicate_company_symbols,
     inspection.DUPLICATE_COMPANY_SYMBOLS_SQL),
    ("read_rules", inspection.read_rules, inspection.READ_RULES_SQL),
    ("feed_file_audit", inspection.feed_file_audit, inspection.FEED_FILE_AUDIT_SQL),
    ("symbol_variants", inspection.symbol_variants, inspection.SYMBOL_VARIANTS_SQL),
    ("late_arrivals", inspection.late_arrivals, inspection.LATE_ARRIVALS_SQL),
    ("latest_close_per_symbol", history.latest_close_per_symbol,
     history.LATEST_CLOSE_PER_SYMBOL_SQL),
    ("history_gaps", history.history_gaps, history.HISTORY_GAPS_SQL),
    ("last_n_bars", history.last_n_bars, history.LAST_N_BARS_SQL),
    ("band_status_history", history.band_status_history, history.BAND_STATUS_HISTORY_SQL),
    ("breach_counts", history.breach_counts, history.BREACH_COUNTS_SQL),
    ("breach_spells", trends.breach_spells, trends.BREACH_SPELLS_SQL),
    ("price_trends", trends.price_trends, trends.PRICE_TRENDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, job, sql, folder):
    from table_rows import data_dir

    tables = str(data_dir() / folder)
    got = job(spark, tables)
    assert_same_rows(rows_of_spark(got), rows_of_sql(tables, sql, got.columns))
