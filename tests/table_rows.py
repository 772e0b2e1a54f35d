"""Test tables, and their rows in a form that can be compared between Spark, DuckDB and Python."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

TABLES = ("quote_payloads", "bar_feed", "company_master", "watchlist", "price_bands", "quote_history")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def norm(v):
    """A comparable form of a cell from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(tables_dir: str, sql: str, columns) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = Counter()
    for r in res.fetchall():
        row = dict(zip(names, r))
        out[tuple(norm(row[c]) for c in columns)] += 1
    return out


def assert_same_rows(got: Counter, want: Counter) -> None:
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}"
    )
