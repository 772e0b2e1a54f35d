"""Quotes from request to history: what the quote service replies is landed, loaded and judged.

Each job takes (spark, tables_dir) and returns a DataFrame. Recorded replies play the service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schema
from quoteflow.operators import bands as BD
from quoteflow.plans import extract as X
from quoteflow.plans.alerting import RECIPIENT, SENDER
from quoteflow.plans.history import payload_source
from quoteflow.plans.inputs import Inputs, spread
from quoteflow.plans.load import load, open_warehouse
from quoteflow.session import job_dir, written
from quoteflow.sinks.tables import Warehouse
from quoteflow.sources import quote_service


def replay(replies: DataFrame, landing_dir: str) -> DataFrame:
    """Send all recorded requests again, answered by the recorded replies, and land the usable ones; one row per request."""
    first = F.min_by(F.struct("run_at", "chunk", "symbols"), "attempt").alias("first")
    requests = replies.groupBy("request_id").agg(first).select("request_id", "first.*")
    fetched = written(quote_service.fetch_quotes(requests, quote_service.recorded_service(replies), pause_s=0), "fetched_quotes")
    quote_service.land(fetched, landing_dir)
    return fetched


def fetch_quotes_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded requests sent again: what landed, and what failed after how many tries."""
    return replay(Inputs(spark, tables_dir).replies, job_dir(spark, "landed_quotes"))


def fetch_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain for all runs: request, land, load into history, write the alerts; returns the history.

    A run is loaded and judged with the replies that it got. Requests that got none are kept in the folder
    ``failed_requests`` beside the history.
    """
    inp = Inputs(spark, tables_dir)
    wh = open_warehouse(Warehouse.fresh(spark, "fetch_and_load"), inp.history)
    fetched = replay(inp.replies, f"{wh.root}/landing")
    fetched.where("outcome = 'failed'").drop("landed_at", "body").write.parquet(f"{wh.root}/failed_requests")
    landed = spread(spark.read.schema(schema.QUOTE_PAYLOADS).parquet(f"{wh.root}/landing"))
    load_and_alert(wh, landed, inp)
    return wh.read_history()


def load_and_alert(wh: Warehouse, landed: DataFrame, inp: Inputs) -> None:
    """Load all landed responses and write the alerts of their runs; doing it again changes nothing."""
    load(wh, [payload_source(landed, inp.master, inp.watchlist)], "fetch_and_load")
    alerts = BD.alerts(BD.breaches(X.payload_closes(landed), inp.bands))
    wh.write_outbox(BD.addressed(alerts, SENDER, RECIPIENT), written(landed.select("run_at").distinct(), "landed_runs"))
