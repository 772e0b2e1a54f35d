"""Jobs on single runs, typed rows and rejects, compared with the row-by-row statement of the rules."""

from __future__ import annotations
from datetime import datetime

import pytest

import bruteforce as BF
from quoteflow.plans import extraction, history


class Rules:
    """What the rules make of the stored tables."""

    def __init__(self, tables):
        companies = BF.watched(tables)
        self.bars, self.lines = BF.payload_bars(tables), BF.feed_bars(tables)
        self.batch, self.feed = BF.extract(self.bars, companies), BF.extract(self.lines, companies)
        self.history, self.bands = BF.table(tables, "quote_history"), BF.table(tables, "price_bands")

    def newest(self, rows):
        last = max(r["run_at"] for r in rows)
        return [r for r in rows if r["run_at"] == last]

    def retained(self):
        staged = {t["quote_key"] for t in typed(self.newest(self.feed))}
        return [h for h in self.history if h["quote_key"] not in staged]

    def latest_day(self):
        dates = {}
        for r in self.batch:
            if day := BF.real_date(r["datetime"]):
                dates[r["run_at"]] = max(day, dates.get(r["run_at"], day))
        return [r for r in self.batch if r["run_at"] in dates and BF.real_date(r["datetime"]) == dates[r["run_at"]]]

    def rejected(self, bars, batch, names):
        """Distinct bars that don't load; the reason only tells those set aside from the others."""
        kept = {(r["run_at"], r["order"], r["symbol"]): r for r in batch}
        rows = []
        for bar in BF.distinct_bars(bars):
            first = kept.get((bar["run_at"], bar["order"], bar["symbol"]))
            if first is None or BF.typed(first) is None:
                rows.append(dict(bar, aside=first is None, **{new: bar[old] for new, old in names.items()}))
        return rows


def typed(rows):
    return [t for t in map(BF.typed, rows) if t]


CUTOFF = datetime(2024, 9, 30, 23, 59, 59, 999999)


@pytest.fixture(scope="module")
def rules(smoke_dir):
    return Rules(smoke_dir)


def test_newest_first(spark, smoke_dir, rules):
    rows = sorted(rules.newest(rules.batch), key=lambda r: r["symbol"])
    rows.sort(key=lambda r: (r["datetime"] is not None, r["datetime"] or ""), reverse=True)
    got = sorted(extraction.newest_first(spark, smoke_dir).collect())
    assert [tuple(r) for r in got] == [(i, r["symbol"], r["datetime"], r["close"], r["quote_key"]) for i, r in enumerate(rows, 1)]
