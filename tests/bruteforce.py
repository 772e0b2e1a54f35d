"""Plain-Python statements of the extraction and load rules, row by row, for small tables.

They follow the written rules directly (parse each body, walk bars in arrival order, apply runs
one at a time) so the Spark jobs can be checked against an independent, obviously-correct form.
"""

from __future__ import annotations

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = ("datetime", "open", "high", "low", "close", "volume")
LIMITS = {"symbol": 50, "company": 300, "sector": 50, "industry": 100}


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def blank(v):
    return None if v is None or re.fullmatch(r"\s*", v) else v


def watched(tables_dir: str) -> dict[str, tuple]:
    listed = {r["symbol"] for r in table(tables_dir, "watchlist")}
    return {
        r["symbol"]: (blank(r["name"]), blank(r["sector"]), blank(r["industry"]))
        for r in table(tables_dir, "company_master")
        if r["symbol"] in listed
    }


def watchlist_problems(tables_dir: str) -> list[str]:
    """Watched symbols with no company row or with several."""
    counts: dict = {}
    for r in table(tables_dir, "company_master"):
        counts[r["symbol"]] = counts.get(r["symbol"], 0) + 1
    return sorted({r["symbol"] for r in table(tables_dir, "watchlist") if counts.get(r["symbol"], 0) != 1})


def payload_bars(tables_dir: str) -> list[dict]:
    """Every bar of every usable response, each payload_id once."""
    seen, out = set(), []
    for r in table(tables_dir, "quote_payloads"):
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not all(isinstance(v, dict) for v in doc.values()):
            continue
        for symbol, entry in doc.items():
            values = entry.get("values")
            if not isinstance(values, list):
                continue
            for pos, bar in enumerate(values):
                row = {f: bar.get(f) for f in FIELDS}
                row.update(run_at=r["run_at"], symbol=symbol, order=(r["chunk"], pos),
                           chunk=r["chunk"], bar_pos=pos)
                out.append(row)
    return out


def feed_bars(tables_dir: str) -> list[dict]:
    """Every feed line, each (file_id, line_no) once."""
    seen, out = set(), []
    for r in table(tables_dir, "bar_feed"):
        k = (r["file_id"], r["line_no"])
        if k in seen:
            continue
        seen.add(k)
        row = {f: r["bar_date" if f == "datetime" else f] for f in FIELDS}
        row.update(run_at=r["run_at"], symbol=r["symbol"], order=k, file_id=r["file_id"],
                   line_no=r["line_no"])
        out.append(row)
    return out


def extract(bars: list[dict], companies: dict[str, tuple]) -> list[dict]:
    """Per run: drop exact repeats, keep the first bar per symbol and date text, enrich."""
    out = []
    runs: dict = {}
    for b in bars:
        runs.setdefault(b["run_at"], []).append(b)
    for run_at, rows in runs.items():
        rows.sort(key=lambda b: b["order"])
        exact, keys = set(), set()
        for b in rows:
            ident = (b["symbol"], *[b[f] for f in FIELDS])
            if ident in exact:
                continue
            exact.add(ident)
            key = (b["symbol"], b["datetime"])
            if key in keys:
                continue
            keys.add(key)
            company, sector, industry = companies.get(b["symbol"], (None, None, None))
            qk = None if b["datetime"] is None else b["symbol"] + b["datetime"]
            out.append(dict(b, extracted_at=run_at, quote_key=qk, company=company,
                            sector=sector, industry=industry))
    return out


def real_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def price(text):
    """(ok, value): null loads as null; plain decimals round half-up to cents below 10^8."""
    if text is None:
        return True, None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return False, None
    v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (abs(v) < Decimal(10) ** 8), v


def volume(text):
    if text is None:
        return True, None
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return False, None
    v = int(text)
    return (-(2**31) <= v < 2**31), v


def typed(row: dict):
    """The history row of an extracted row, or None when any value does not fit."""
    d = real_date(row["datetime"])
    if d is None:
        return None
    out = {"quote_key": row["quote_key"], "trade_date": d, "extracted_at": row["extracted_at"]}
    for f in ("open", "high", "low", "close"):
        ok, v = price(row[f])
        if not ok:
            return None
        out[f] = v
    ok, v = volume(row["volume"])
    if not ok:
        return None
    out["volume"] = v
    for f, n in LIMITS.items():
        if row[f] is not None and len(row[f]) > n:
            return None
        out[f] = row[f]
    return out


def load(history: list[dict], extracted: list[dict]) -> dict[str, dict]:
    """Apply runs in run_at order: each typed row replaces its key's row whole or is added."""
    state = {r["quote_key"]: r for r in history}
    for row in sorted(extracted, key=lambda r: r["extracted_at"]):
        t = typed(row)
        if t is not None:
            state[t["quote_key"]] = t
    return state


def as_double(text):
    """The close read unrounded; None for null, NaN or text that is not a number."""
    if text is None:
        return None
    try:
        v = float(text)
    except ValueError:
        return None
    return None if v != v else v


def band_status(extracted: list[dict], bands: list[dict]) -> list[dict]:
    """Every run paired with every band: the close on the run's latest real date and its status."""
    runs: dict = {}
    for r in extracted:
        runs.setdefault(r["run_at"], []).append(r)
    out = []
    for run_at, rows in runs.items():
        dates = [d for d in (real_date(r["datetime"]) for r in rows) if d is not None]
        latest = max(dates) if dates else None
        closes = {}
        for r in rows:
            if latest is not None and real_date(r["datetime"]) == latest:
                closes[r["symbol"]] = as_double(r["close"])
        for b in bands:
            close = closes.get(b["symbol"])
            lo, hi = b["min_price"], b["max_price"]
            if close is None:
                status = "no_quote"
            elif lo is not None and close < lo:
                status = "below"
            elif hi is not None and close > hi:
                status = "above"
            else:
                status = "ok"
            out.append(dict(run_at=run_at, symbol=b["symbol"], latest_date=latest, close=close,
                            min_price=lo, max_price=hi, status=status))
    return out


def distinct_bars(bars: list[dict]) -> list[dict]:
    """Per run, one row per distinct (symbol, six fields) with its first position and copies."""
    groups: dict = {}
    for b in bars:
        k = (b["run_at"], b["symbol"], *[b[f] for f in FIELDS])
        groups.setdefault(k, []).append(b)
    out = []
    for k, rows in groups.items():
        first = min(rows, key=lambda b: b["order"])
        out.append(dict(first, copies=len(rows)))
    return out
