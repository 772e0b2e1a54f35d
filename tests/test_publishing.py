"""Publishing that is cut off, runs that lose their rows, and runs that land in parts. All bars are made up."""

from __future__ import annotations

import shutil
import tempfile
from datetime import datetime
from pathlib import Path

import pytest

from quoteflow import schema
from quoteflow import streaming as S
from quoteflow.plans import extract as X
from quoteflow.plans.history import feed_source
from quoteflow.plans.load import FEED, load, load_landed, open_warehouse
from quoteflow.sinks.tables import OUTBOX_DDL, Warehouse

OLD, NEW = datetime(2024, 7, 3, 20), datetime(2024, 7, 4, 20)


def stored(spark, days, close):
    rows = [(f"AAA{d}", datetime.fromisoformat(d).date(), "AAA", None, None, None, None, None, None, close, None, OLD) for d in days]
    return spark.createDataFrame(rows, schema.HISTORY)


def closes(df):
    return {r.quote_key: None if r.close is None else float(r.close) for r in df.collect()}


def test_interrupted_publish_is_finished(spark, monkeypatch):
    from decimal import Decimal

    wh = open_warehouse(Warehouse.fresh(spark, "cut_off"), stored(spark, ["2024-06-03", "2024-07-01", "2024-07-02"], Decimal("1.00")))

    def cut_off(self, merge_dir):
        shutil.rmtree(f"{self.root}/history/key_month=2024-07")
        raise OSError("stopped half-way")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_publish_merge", cut_off)
        with pytest.raises(OSError):
            wh.publish(stored(spark, ["2024-07-02", "2024-07-03"], Decimal("2.00")))
    again = open_warehouse(Warehouse(spark, wh.root, wh.ns), None)
    want = {"AAA2024-06-03": 1, "AAA2024-07-01": 1, "AAA2024-07-02": 2, "AAA2024-07-03": 2}
    assert closes(again.read_history()) == want
    again.publish(stored(spark, ["2024-07-02"], Decimal("3.00")))
    assert closes(again.read_history()) == want | {"AAA2024-07-02": 3}


def test_new_catalog_and_emptied_month(spark):
    """A catalog that has lost the tables finds them again, each month where it was last written."""
    from decimal import Decimal

    wh = open_warehouse(Warehouse.fresh(spark, "forgotten"), stored(spark, ["2024-06-03", "2024-07-01", "2024-08-01"], Decimal("1.00")))
    wh.publish(stored(spark, ["2024-07-01", "2024-07-02"], Decimal("2.00")))
    wh.publish(stored(spark, [], None), stored(spark, ["2024-08-01"], None))
    want = {"AAA2024-06-03": 1, "AAA2024-07-01": 2, "AAA2024-07-02": 2}
    assert closes(wh.read_history()) == want
    assert sorted(path.rsplit("=", 1)[1] for path in wh.replaced_months()) == ["2024-07", "2024-08"]
    spark.sql(f"DROP TABLE {wh.history}")
    assert closes(open_warehouse(Warehouse(spark, wh.root, wh.ns), None).read_history()) == want


def test_run_written_again_loses_old_rows(spark):
    wh = Warehouse.fresh(spark, "rewritten")
    wh.ensure_tables()
    runs = spark.createDataFrame([(OLD,), (NEW,)], "run_at timestamp_ntz")
    rows = spark.createDataFrame([(r, "AAA", "a", "b", "s", "t") for r in (OLD, NEW)], OUTBOX_DDL)
    wh.write_outbox(rows, runs)
    wh.write_outbox(rows.limit(0), runs.limit(1))
    assert [r.run_id for r in wh.read_outbox().collect()] == [NEW]


def test_micro_batches_rewrite_nothing(spark):
    """Landed bars are only added to the stored months, which read rightly before and after they are written anew."""
    from decimal import Decimal

    master = spark.createDataFrame([("AAA", "A", None, None, None, None)], schema.COMPANY_MASTER)
    dim = X.watched_dimension(master, spark.createDataFrame([("AAA",)], schema.WATCHLIST))
    wh = open_warehouse(Warehouse.fresh(spark, "added"), stored(spark, ["2024-06-03", "2024-07-01", "2024-07-02"], Decimal("1.00")))
    files = [(3, NEW, "2024-07-01", "3"), (2, NEW, "2024-07-01", "2"), (1, OLD, "2024-07-01", "9"), (2, NEW, "2024-07-01", "2"), (4, OLD, "2024-08-01", "4")]
    wanted = {"AAA2024-06-03": 1, "AAA2024-07-01": 1, "AAA2024-07-02": 1}
    for (file, run, day, close), now in zip(files, (3, 2, 2, 2, 2), strict=True):
        rows = [(file, run, run, 0, "AAA", day, None, None, None, close, None)]
        load_landed(wh, FEED, spark.createDataFrame(rows, schema.BAR_FEED), *dim)
        wanted |= {"AAA2024-07-01": now} | ({"AAA2024-08-01": 4} if file == 4 else {})
        assert closes(wh.read_history()) == wanted
    assert not (Path(wh.root) / "published").exists()
    assert [(r.unit_id, r.reason) for r in wh.read_rejects().collect()] == [(3, "duplicate_key")]
    wh.settle()
    wh.settle()
    assert [p.name for p in (Path(wh.root) / "published").iterdir()] == ["0000000000"]
    assert closes(wh.read_history()) == wanted
    wh.add_landed(spark.table(wh.history).where("source IS NOT NULL").drop("standing", "key_month"))
    wh.publish(stored(spark, ["2024-07-02"], Decimal("5.00")))
    assert closes(wh.read_history()) == wanted | {"AAA2024-07-02": 5}


def test_batch_stays_cached(spark):
    master = spark.createDataFrame([("AAA", "A", None, None, None, None)], schema.COMPANY_MASTER)
    watchlist = spark.createDataFrame([("AAA",)], schema.WATCHLIST)
    feed = spark.createDataFrame([(1, NEW, NEW, 0, "AAA", "2024-07-01", None, None, None, "1", None)], schema.BAR_FEED)
    source = feed_source(feed, master, watchlist)
    source.bars.persist()
    load(open_warehouse(Warehouse.fresh(spark, "cached"), None), [source], "load")
    assert source.bars.storageLevel.useMemory
    source.bars.unpersist()


def test_watchlist_failure_names_all(spark):
    names = [f"S{i:03d}" for i in range(70)]
    master = spark.createDataFrame([], schema.COMPANY_MASTER)
    with pytest.raises(ValueError) as err:
        X.watched_dimension(master, spark.createDataFrame([(n,) for n in names], schema.WATCHLIST))
    assert all(n in str(err.value) for n in names)
