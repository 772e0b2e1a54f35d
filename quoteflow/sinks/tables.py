"""History, staging, quarantine, outbox and progress tables on Parquet.

All tables live under one root folder, registered in the session catalog as one namespace with
``CREATE SCHEMA/TABLE IF NOT EXISTS``, so creating them again never alters or empties them.

History is partitioned by ``key_month``, the ``yyyy-MM`` month of the date that ends the
``quote_key`` (``other`` when the key ends in no date). The partition is a function of the key
alone, so a key can never move between partitions, and an upsert is complete when it rewrites the
months of the keys it stages:

1. stage the typed batch, one partition per run (staging again replaces the run's partition);
2. merge the staged rows with just those months of history into a new, numbered folder;
3. point the history's partitions of these months to that folder, leaving every other month as it was;
4. remove the runs' staging.

Each month is written once, and readers of the old files are not disturbed. A complete folder that the history doesn't
read yet was cut off in step 3. :meth:`Warehouse.recover` finishes it, which happens whenever the tables are opened and
before every publish. A catalog that has never seen the tables learns from the folders where each month lies.
Publishing assumes one writer at a time. Files that a publish replaced go with the next but one of the same
:class:`Warehouse`; those of earlier processes stay and are listed by :meth:`Warehouse.replaced_months`.

Streams see a run in parts, so the bar that stands for a key in a run may still change. For them the
history table also keeps the bars that do not stand at present, at most one per key and run, with their raw text;
``standing`` tells which row is the key's history. Readers of :meth:`Warehouse.read_history` see only those.
A micro-batch only adds its bars to the months' files, with ``standing`` null, so that its cost does not grow with the
history. Readers judge such months as they read them, until :meth:`Warehouse.settle` or a publish writes them anew.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.schema import HISTORY_COLUMNS, KEY_MONTH
from quoteflow.session import shared_dir

HISTORY_DDL = (
    "quote_key STRING, trade_date DATE, symbol VARCHAR(50), company VARCHAR(300), "
    "sector VARCHAR(50), industry VARCHAR(100), open DECIMAL(10,2), high DECIMAL(10,2), "
    "low DECIMAL(10,2), close DECIMAL(10,2), volume INT, extracted_at TIMESTAMP_NTZ"
)
REJECTS_DDL = (
    "unit_id BIGINT, chunk INT, position INT, symbol STRING, datetime STRING, "
    "open STRING, high STRING, low STRING, close STRING, volume STRING, reason STRING, "
    "run_at TIMESTAMP_NTZ"
)
OUTBOX_DDL = (
    "run_id TIMESTAMP_NTZ, symbol STRING, sender STRING, recipient STRING, subject STRING, "
    "body STRING"
)
ALERTS_DDL = (
    "run_at TIMESTAMP_NTZ, symbol STRING, status STRING, subject STRING, body STRING, "
    "close DOUBLE, min_price DOUBLE, max_price DOUBLE"
)
PAYLOAD_REJECTS_DDL = "payload_id BIGINT, run_at TIMESTAMP_NTZ, symbol STRING, reason STRING"
# Of bars that a stream has applied: where they come from, their place in the run, their symbol and fields as text,
# and why they don't load, if so. Rows that a batch load wrote have an empty place, those from before any load none.
LANDED_DDL = "source STRING, arrival ARRAY<BIGINT>, raw ARRAY<STRING>, reason STRING, standing BOOLEAN"
BREACHES_DDL = (
    "run_at TIMESTAMP_NTZ, symbol STRING, status STRING, close DOUBLE, min_price DOUBLE, "
    "max_price DOUBLE"
)


def key_month(quote_key: F.Column) -> F.Column:
    """The ``yyyy-MM`` month of the date ending a key, or ``other``."""
    m = F.regexp_extract(quote_key, r"([0-9]{4}-[0-9]{2})-[0-9]{2}\z", 1)
    return F.when(m != "", m).otherwise(F.lit("other"))


def run_partition(run_at: F.Column) -> F.Column:
    """Folder-safe text naming a run by its extraction time."""
    return F.date_format(run_at, "yyyyMMdd'T'HHmmssSSSSSS")


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fs_delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def fs_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _standing(rows: DataFrame, loaded: bool) -> DataFrame:
    """Typed rows as the history table stores them; ``loaded`` if a run wrote them."""
    place = F.array().cast("array<bigint>") if loaded else F.lit(None).cast("array<bigint>")
    empty = {"source": "string", "raw": "array<string>", "reason": "string"}
    landed = {"arrival": place, "standing": F.lit(True)} | {name: F.lit(None).cast(kind) for name, kind in empty.items()}
    return rows.select(*HISTORY_COLUMNS).withColumns(landed | {KEY_MONTH: key_month(F.col("quote_key"))})


def _judged(rows: DataFrame) -> DataFrame:
    """Whole months of the history table with ``standing`` set, and one bar per key, run and source.

    In each run of a source the bar that arrived first stands for its key, whether it loads or not; of those that load, the
    newest run's is the key's history. Rows from before any load give way to all. One shuffle by key serves both steps.
    """
    place = F.coalesce("arrival", F.array().cast("array<bigint>"))
    first = F.row_number().over(Window.partitionBy("quote_key", "extracted_at", "source").orderBy(place)) == 1
    order = [F.col("reason").isNotNull(), F.col("arrival").isNull(), F.col("extracted_at").desc_nulls_last(), F.col("source")]
    newest = F.row_number().over(Window.partitionBy("quote_key").orderBy(*order)) == 1
    firsts = rows.repartition("quote_key").withColumn("first", first).where("first").drop("first")
    return firsts.withColumn("standing", newest & F.col("reason").isNull())


class Warehouse:
    """The tables of one deployment, rooted at ``root`` and named ``namespace`` in the catalog."""

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse of its own under the session's shared folder."""
        token = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_dir(spark)}/quoteflow/{name}/{token}", f"qf_{name}_{token}")

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.ns = namespace
        self._made: dict[str, str] = {}
        self._unread: list[str] = []

    # table names
    @property
    def history(self) -> str:
        return f"{self.ns}.quote_history"

    @property
    def staging(self) -> str:
        return f"{self.ns}.quote_staging"

    @property
    def rejects(self) -> str:
        return f"{self.ns}.bar_rejects"

    @property
    def outbox(self) -> str:
        return f"{self.ns}.alert_outbox"

    @property
    def payload_rejects(self) -> str:
        return f"{self.ns}.payload_rejects"

    @property
    def breaches(self) -> str:
        return f"{self.ns}.band_breaches"

    @property
    def alerts(self) -> str:
        return f"{self.ns}.band_alerts"

    @property
    def progress(self) -> str:
        return f"{self.ns}.load_progress"

    def ensure_tables(self) -> None:
        """Create the namespace and all tables if absent; existing tables are left untouched."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.ns} LOCATION '{self.root}'")
        run = "run_part STRING"
        known = self._create(self.history, f"{HISTORY_DDL}, {LANDED_DDL}", f"{KEY_MONTH} STRING", "history")
        self._create(self.staging, HISTORY_DDL, run, "staging")
        self._create(self.rejects, REJECTS_DDL, f"{run}, source STRING", "rejects")
        self._create(self.outbox, OUTBOX_DDL, run, "outbox")
        self._create(self.payload_rejects, PAYLOAD_REJECTS_DDL, run, "payload_rejects")
        self._create(self.breaches, BREACHES_DDL, run, "breaches")
        self._create(self.alerts, ALERTS_DDL, run, "alerts")
        self._create(self.progress, "job STRING, last_run TIMESTAMP_NTZ, runs BIGINT", "", "progress")
        self.recover(every=not known)

    def _create(self, table: str, columns: str, parts: str, folder: str) -> bool:
        """Create a table if absent; whether the catalog knew it. One that is new to it finds the partitions stored before."""
        known, path = self.spark.catalog.tableExists(table), f"{self.root}/{folder}"
        stored = bool(parts) and not known and fs_exists(self.spark, path)
        split = f"PARTITIONED BY ({', '.join(part.split()[0] for part in parts.split(', '))})" if parts else ""
        listed = f"{columns}, {parts}" if parts else columns
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({listed}) USING parquet {split} LOCATION '{path}'")
        if stored:
            self.spark.catalog.recoverPartitions(table)
        return known

    # reads
    def read_history(self) -> DataFrame:
        return self._history().where("standing").select(*HISTORY_COLUMNS)

    def _history(self, months: list[str] | None = None) -> DataFrame:
        """The history table, or some months of it, with ``standing`` set in every row."""
        self.spark.catalog.refreshTable(self.history)
        rows = self.spark.table(self.history)
        rows = rows if months is None else rows.where(F.col(KEY_MONTH).isin(months))
        unsettled = self._unsettled(rows)
        if not unsettled:
            return rows
        new = F.col(KEY_MONTH).isin(unsettled)
        return rows.where(~new).unionByName(_judged(rows.where(new)))

    def _unsettled(self, rows: DataFrame) -> list[str]:
        """The months to which streams have added bars since they were last written whole."""
        return [r[0] for r in rows.where("standing IS NULL").select(KEY_MONTH).distinct().collect()]

    def _rows(self, table: str, run: str) -> DataFrame:
        """The rows of a table with one partition per run; a row without a run only says that the run has none."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table).where(F.col(run).isNotNull())

    def read_staging(self, runs: DataFrame | None = None) -> DataFrame:
        staged = self._rows(self.staging, "extracted_at")
        if runs is not None:
            staged = staged.join(runs.select(run_partition(F.col("run_at")).alias("run_part")), "run_part", "left_semi")
        return staged

    def read_rejects(self) -> DataFrame:
        return self._rows(self.rejects, "run_at").drop("run_part")

    def read_outbox(self) -> DataFrame:
        return self._rows(self.outbox, "run_id").drop("run_part")

    def read_breaches(self) -> DataFrame:
        return self._rows(self.breaches, "run_at").drop("run_part")

    # writes
    def _overwrite_partitions(self, df: DataFrame, table: str) -> None:
        """Replace just the partitions present in ``df``; all other partitions stay.

        ``insertInto`` takes the overwrite mode from the session, not from writer options, so
        dynamic mode is set for the length of the insert. Rows of a stream's micro-batch belong to
        a session of their own, so the mode is set there.
        """
        cols = [f.name for f in self.spark.table(table).schema.fields]
        key, conf = "spark.sql.sources.partitionOverwriteMode", df.sparkSession.conf
        prior = conf.get(key, None)
        conf.set(key, "dynamic")
        try:
            df.select(*cols).write.insertInto(table, overwrite=True)
        finally:
            if prior is None:
                conf.unset(key)
            else:
                conf.set(key, prior)
        self.spark.catalog.refreshTable(table)

    def _overwrite_runs(self, rows: DataFrame, run_at: str, table: str, runs: DataFrame | None = None) -> None:
        """Write rows into one partition per run, replacing what the runs had.

        ``runs`` (``run_at`` and other partition columns) also names runs that may have no rows now, whose old ones go.
        Adaptive execution splits large runs over several tasks and writes small ones together.
        """
        rows = rows.withColumn("run_part", run_partition(F.col(run_at)))
        if runs is not None:
            parts = runs.withColumn("run_part", run_partition(F.col("run_at"))).drop("run_at").distinct()
            rows = rows.unionByName(parts, allowMissingColumns=True)
        self._overwrite_partitions(rows.hint("rebalance", "run_part"), table)

    def import_history(self, rows: DataFrame) -> None:
        """Fill an empty history table from existing typed rows (one per key)."""
        self.spark.catalog.refreshTable(self.history)
        if self.spark.table(self.history).limit(1).count():
            return
        self._overwrite_partitions(_standing(rows, loaded=False).hint("rebalance", KEY_MONTH), self.history)

    def stage(self, typed: DataFrame, runs: DataFrame | None = None) -> None:
        """Write typed rows to staging, one partition per run; a run staged again is replaced."""
        self._overwrite_runs(typed, "extracted_at", self.staging, runs)

    def drop_staging(self, run_parts: Iterable[str]) -> None:
        for part in run_parts:
            fs_delete(self.spark, f"{self.root}/staging/run_part={part}")
        self.spark.catalog.refreshTable(self.staging)

    def publish(self, batch: DataFrame, staged: DataFrame | None = None, former: DataFrame | None = None) -> None:
        """Upsert ``batch`` (typed rows, at most one per quote_key) into history.

        Only the months of the batch's keys are read and rewritten; a staged key replaces the
        stored row whole, new keys are added, and all other rows stay as they were. ``staged`` holds the keys
        to replace, where they can be read with less work; keys that the batch lacks go. ``former`` holds rows from
        before any load that are put back for such keys.
        """
        self.recover()
        keys = (batch if staged is None else staged).select("quote_key")
        months = self._months(keys)
        if months:
            kept = self._history(months).join(keys, "quote_key", "left_anti")
            merged = kept.unionByName(_standing(batch, loaded=True))
            self._publish_months(merged if former is None else merged.unionByName(_standing(former, loaded=False)), months)

    def landed(self, bars: DataFrame, source: str) -> DataFrame:
        """What the history holds of the keys and runs of ``bars`` from streams of ``source``."""
        wanted = bars.select("quote_key", "extracted_at")
        month, run = key_month(F.col("quote_key")), F.col("extracted_at")
        months, first, last = wanted.agg(F.collect_set(month), F.min(run), F.max(run)).first()
        stored = self.read_history_partitions(months).where((F.col("source") == source) & F.col("raw").isNotNull())
        return stored.where(run.between(F.lit(first), F.lit(last))).join(wanted, ["quote_key", "extracted_at"], "left_semi")

    def add_landed(self, bars: DataFrame) -> None:
        """Add bars of runs that are still landing, in any order and any number of times.

        ``bars`` has the history columns, ``source``, ``arrival`` (the bar's place in its run), ``raw`` and ``reason``
        (null if it loads). Nothing stored is written again: which bars stand is judged when the months are read.
        """
        self.recover()
        fresh = bars.withColumn("standing", F.lit(None).cast("boolean")).withColumn(KEY_MONTH, key_month(F.col("quote_key")))
        columns = [f.name for f in self.spark.table(self.history).schema.fields]
        fresh.select(*columns).hint("rebalance", KEY_MONTH).write.insertInto(self.history)
        self.spark.catalog.refreshTable(self.history)

    def settle(self) -> None:
        """Write the months to which streams have added bars anew, so that reading them takes no judging."""
        self.recover()
        self.spark.catalog.refreshTable(self.history)
        months = self._unsettled(self.spark.table(self.history))
        if months:
            self._publish_months(_judged(self.read_history_partitions(months)), months)

    def _months(self, keys: DataFrame) -> list[str]:
        return [r[0] for r in keys.select(key_month(F.col("quote_key"))).distinct().collect()]

    def _published(self) -> list[str]:
        """The folders of all publishes, oldest first."""
        fs, folder = _fs(self.spark, f"{self.root}/published")
        return sorted(s.getPath().toString() for s in (fs.listStatus(folder) if fs.exists(folder) else ()))

    def _publish_months(self, merged: DataFrame, months: list[str]) -> None:
        """Write the whole content of ``months`` into a new folder, then let the history read them from there."""
        earlier = self._published()
        merge_dir = f"{self.root}/published/{int(earlier[-1].rsplit('/', 1)[1]) + 1 if earlier else 0:010d}"
        for month in months:  # one that has lost all its rows gets an empty folder
            fs, folder = _fs(self.spark, f"{merge_dir}/{KEY_MONTH}={month}")
            fs.mkdirs(folder)
        merged.hint("rebalance", KEY_MONTH).write.mode("append").partitionBy(KEY_MONTH).parquet(merge_dir)
        self._publish_merge(merge_dir)
        for folder in self._unread:
            fs_delete(self.spark, folder)
        self._unread = [self._made[month] for month in months if month in self._made]
        self._made |= {month: f"{merge_dir}/{KEY_MONTH}={month}" for month in months}

    def _publish_merge(self, merge_dir: str) -> None:
        fs, folder = _fs(self.spark, merge_dir)
        found = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.history}").collect()}
        places = {name: f"PARTITION ({KEY_MONTH} = '{name.split('=')[1]}')" for name in found}
        new = " ".join(f"{place} LOCATION '{merge_dir}/{name}'" for name, place in places.items() if name not in known)
        if new:
            self.spark.sql(f"ALTER TABLE {self.history} ADD {new}")
        for name in known.intersection(places):
            self.spark.sql(f"ALTER TABLE {self.history} {places[name]} SET LOCATION '{merge_dir}/{name}'")
        fs.create(_fs(self.spark, f"{merge_dir}/_PUBLISHED")[1]).close()
        self.spark.catalog.refreshTable(self.history)

    def recover(self, every: bool = False) -> None:
        """Let the history read what was merged in full but not published; with ``every``, what was ever published."""
        waiting = []
        for merge_dir in reversed(self._published()):
            if not every and fs_exists(self.spark, f"{merge_dir}/_PUBLISHED"):
                break
            if fs_exists(self.spark, f"{merge_dir}/_SUCCESS"):
                waiting.append(merge_dir)
        for merge_dir in reversed(waiting):
            self._publish_merge(merge_dir)

    def replaced_months(self) -> list[str]:
        """Folders with months of the history that later publishes have replaced, free to be removed."""
        newest: dict[str, str] = {}
        replaced = []
        for merge_dir in [f"{self.root}/history", *self._published()]:
            if merge_dir.endswith("/history") or fs_exists(self.spark, f"{merge_dir}/_PUBLISHED"):
                fs, folder = _fs(self.spark, merge_dir)
                for status in fs.listStatus(folder) if fs.exists(folder) else ():
                    if status.isDirectory():
                        path, month = status.getPath().toString(), status.getPath().getName()
                        replaced += [newest[month]] if month in newest else []
                        newest[month] = path
        return replaced

    def read_history_partitions(self, months: list[str]) -> DataFrame:
        self.spark.catalog.refreshTable(self.history)
        return self.spark.table(self.history).where(F.col(KEY_MONTH).isin(months))

    def write_rejects(self, rejects: DataFrame, runs: DataFrame | None = None) -> None:
        """Quarantine rejected bars, one partition per run and source; one written again is replaced.

        ``runs`` (``run_at``, ``source``) also names those that may have no rejects now.
        """
        self._overwrite_runs(rejects, "run_at", self.rejects, runs)

    def write_payload_rejects(self, rejects: DataFrame) -> None:
        """Quarantine unusable responses and entries, one partition per run."""
        self._overwrite_runs(rejects, "run_at", self.payload_rejects)

    def read_payload_rejects(self) -> DataFrame:
        return self._rows(self.payload_rejects, "run_at").drop("run_part")

    def write_outbox(self, messages: DataFrame, runs: DataFrame) -> None:
        """Write the addressed messages of ``runs``, one partition per run; other runs stay."""
        self._overwrite_runs(messages, "run_id", self.outbox, runs)

    def write_alerts(self, rows: DataFrame, runs: DataFrame) -> None:
        """Write the alert rows of ``runs``, one partition per run; other runs stay."""
        self._overwrite_runs(rows, "run_at", self.alerts, runs)

    def read_alerts(self) -> DataFrame:
        return self._rows(self.alerts, "run_at").drop("run_part")

    def write_breaches(self, rows: DataFrame, runs: DataFrame) -> None:
        """Write the band breaches of ``runs``, one partition per run; other runs stay."""
        self._overwrite_runs(rows, "run_at", self.breaches, runs)

    def record_progress(self, job: str, last_run) -> None:
        """Record the last run a job applied, so a restart continues after it."""
        s = self.spark
        row = s.createDataFrame([(job, last_run)], "job string, last_run timestamp_ntz")
        prior = s.table(self.progress).where(F.col("job") != job).select("job", "last_run")
        marker = f"{self.root}/_progress_next/{uuid.uuid4().hex}"
        prior.unionByName(row).withColumn("runs", F.lit(None).cast("bigint")).write.parquet(marker)
        s.read.parquet(marker).write.insertInto(self.progress, overwrite=True)
        fs_delete(s, marker)
        s.catalog.refreshTable(self.progress)

    def last_run(self, job: str):
        """The last run that ``job`` recorded, or None."""
        self.spark.catalog.refreshTable(self.progress)
        rows = self.spark.table(self.progress).where(F.col("job") == job).select("last_run").collect()
        return rows[0][0] if rows else None
