"""History in a remote SQL warehouse, loaded through a staging table over JDBC.

Rows never pass through the Spark driver: executors bulk-append each run's typed rows to the
staging table with ``DataFrame.write.jdbc``, and the driver only issues set-based statements that
the warehouse runs on its own data. Each run is applied in one transaction (delete the staged keys
from history, insert the staged rows), so a failed run leaves history as it was before that run;
the run's staging rows are removed only after the commit.

The warehouse and its JDBC driver are supplied by the caller (URL, user, password, driver class).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schema import HISTORY_COLUMNS
from quoteflow.session import written

COLUMN_TYPES = (
    "quote_key VARCHAR(80) PRIMARY KEY, trade_date DATE, symbol VARCHAR(50), "
    "company VARCHAR(300), sector VARCHAR(50), industry VARCHAR(100), open DECIMAL(10,2), "
    "high DECIMAL(10,2), low DECIMAL(10,2), close DECIMAL(10,2), volume INTEGER, "
    "extracted_at TIMESTAMP"
)
STAGING_TYPES = COLUMN_TYPES.replace(" PRIMARY KEY", "") + ", run_part VARCHAR(32)"


@dataclass(frozen=True)
class Warehouse:
    """Connection settings and table names of one warehouse schema."""

    url: str
    schema: str
    properties: dict[str, str] = field(default_factory=dict)
    history_table: str = "quote_history"
    staging_table: str = "quote_staging"

    @property
    def history(self) -> str:
        return f"{self.schema}.{self.history_table}"

    @property
    def staging(self) -> str:
        return f"{self.schema}.{self.staging_table}"


def _connection(spark: SparkSession, wh: Warehouse):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in wh.properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in wh.properties:
        jvm.java.lang.Class.forName(wh.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(wh.url, props)


def _execute(spark: SparkSession, wh: Warehouse, statements: list[tuple[str, list]]) -> None:
    """Run statements in one transaction: all commit together or none does."""
    conn = _connection(spark, wh)
    try:
        conn.setAutoCommit(False)
        for sql, params in statements:
            stmt = conn.prepareStatement(sql)
            for i, p in enumerate(params, start=1):
                stmt.setString(i, p)
            stmt.execute()
            stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def ensure_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the schema, history and staging tables if absent."""
    _execute(
        spark,
        wh,
        [
            (f"CREATE SCHEMA IF NOT EXISTS {wh.schema}", []),
            (f"CREATE TABLE IF NOT EXISTS {wh.history} ({COLUMN_TYPES})", []),
            (f"CREATE TABLE IF NOT EXISTS {wh.staging} ({STAGING_TYPES})", []),
        ],
    )


def _write(df: DataFrame, wh: Warehouse, table: str) -> None:
    df.write.jdbc(wh.url, table, mode="append", properties=dict(wh.properties))


def apply_run(spark: SparkSession, wh: Warehouse, typed: DataFrame, run_part: str) -> None:
    """Stage one run's typed rows, then delete and insert them into history in one transaction.

    Rows that a failed try left in staging are cleared first.
    """
    cols = ", ".join(HISTORY_COLUMNS)
    _execute(spark, wh, [(f"DELETE FROM {wh.staging} WHERE run_part = ?", [run_part])])
    _write(typed.select(*HISTORY_COLUMNS, F.lit(run_part).alias("run_part")), wh, wh.staging)
    _execute(
        spark,
        wh,
        [
            (
                f"DELETE FROM {wh.history} WHERE quote_key IN "
                f"(SELECT quote_key FROM {wh.staging} WHERE run_part = ?)",
                [run_part],
            ),
            (
                f"INSERT INTO {wh.history} ({cols}) SELECT {cols} FROM {wh.staging} "
                f"WHERE run_part = ?",
                [run_part],
            ),
        ],
    )
    _execute(spark, wh, [(f"DELETE FROM {wh.staging} WHERE run_part = ?", [run_part])])


def load_history_jdbc(
    spark: SparkSession, typed: DataFrame, wh: Warehouse, seed_history: DataFrame | None = None
) -> DataFrame:
    """Apply every run of ``typed`` (history columns, one row per key and run) in run order.

    ``seed_history`` fills an empty target first. Returns the warehouse history as read back.
    """
    ensure_tables(spark, wh)
    target = spark.read.jdbc(wh.url, wh.history, properties=dict(wh.properties))
    if seed_history is not None and target.limit(1).count() == 0:
        apply_run(spark, wh, seed_history, "first fill")
    typed = written(typed, "warehouse_rows")
    parts = typed.select(
        "extracted_at", F.date_format("extracted_at", "yyyyMMdd'T'HHmmssSSSSSS").alias("run_part")
    ).distinct()
    for row in parts.orderBy("extracted_at").collect():
        run = typed.where(F.col("extracted_at") == F.lit(row.extracted_at))
        apply_run(spark, wh, run, row.run_part)
    return spark.read.jdbc(wh.url, wh.history, properties=dict(wh.properties))
