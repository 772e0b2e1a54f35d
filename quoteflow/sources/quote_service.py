"""Requests for daily bars to the remote quote service.

A table of requests (``request_id``, ``run_at``, ``chunk``, ``symbols``) is sent to a service: a function that takes
requests and the number of the try, and adds ``status``, ``replied_at`` and ``body`` to each row. A request whose reply
is of no use is tried again, up to ``TRIES`` times in all. Each try is one job over the requests that are still open,
and its replies are written to the shared folder before the next, so a lost executor never costs an answer that is
already there. A request that stays without a usable reply is reported as failed; an error never passes for a body.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import reduce
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.session import written
from quoteflow.sources.payloads import parse_payloads

Service = Callable[[DataFrame, int], DataFrame]

REQUESTS = "request_id bigint, run_at timestamp_ntz, chunk int, symbols array<string>"
CHUNK_SIZE = 25
#: One try and five retries, three minutes apart.
TRIES = 6
PAUSE_S = 180
REQUEST_TIMEOUT_S = 60


def http_get(url: str, params: dict[str, str]) -> tuple[int | None, str | None]:
    """Status and body of a GET; both null if no reply came."""
    try:
        with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode(params)}", timeout=REQUEST_TIMEOUT_S) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def http_service(url: str, params: dict[str, str], at_once: int = 32, get=http_get) -> Service:
    """The real service: one GET per request, sent by the executors, ``at_once`` of them at a time.

    ``params`` go with every request, such as ``interval``, ``outputsize``, ``exchange`` and ``apikey``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                status, body = get(url, {**params, "symbol": ",".join(row.column("symbols")[0].as_py()), "format": "JSON"})
                reply = {
                    "status": pa.array([status], pa.int32()),
                    "replied_at": pa.array([datetime.now()], pa.timestamp("us")),
                    "body": pa.array([body], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(dict(zip(row.schema.names, row.columns)) | reply)

    def service(requests: DataFrame, number: int) -> DataFrame:
        replies = T.StructType(requests.schema.fields + T.StructType.fromDDL("status int, replied_at timestamp_ntz, body string").fields)
        return requests.repartition(at_once).mapInArrow(ask, replies)

    return service


def recorded_service(replies: DataFrame) -> Service:
    """A service that answers from recorded ``replies``: the n-th try of a request gets its n-th attempt.

    A request with no attempt left gets no row, which ends it. Attempts recorded twice count once.
    """
    attempts = Window.partitionBy("request_id").orderBy("attempt")
    numbered = replies.select("request_id", "attempt", "status", "replied_at", "body", F.dense_rank().over(attempts).alias("number"))
    kept = written(numbered.filter(F.col("number") <= TRIES).dropDuplicates(["request_id", "attempt"]), "recorded_replies")

    def service(requests: DataFrame, number: int) -> DataFrame:
        return requests.join(kept.filter(F.col("number") == number).drop("attempt", "number"), "request_id")

    return service


def quote_requests(spark: SparkSession, symbols: list[str], run_at: datetime, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Requests for ``symbols``, ``chunk_size`` of them in each."""
    if not symbols:
        raise ValueError("no symbol to request")
    first_id = int(run_at.timestamp()) * 100_000
    chunks = [symbols[i : i + chunk_size] for i in range(0, len(symbols), chunk_size)]
    return spark.createDataFrame([(first_id + i, run_at, i, chunk) for i, chunk in enumerate(chunks)], REQUESTS)


def fetch_quotes(requests: DataFrame, service: Service, pause_s: float = PAUSE_S) -> DataFrame:
    """Send ``requests`` until each has a usable reply or no try left; one row per request.

    ``outcome`` is ``landed``, with the usable reply's ``status``, ``body`` and ``landed_at``, or ``failed``, with the
    last try's ``status`` only. ``tries`` is how many were made.
    """
    made, waiting = [], requests
    for number in range(1, TRIES + 1):
        if made:
            time.sleep(pause_s)
        replies = parse_payloads(service(waiting, number).withColumn("reply", F.col("body")))
        usable = F.coalesce((F.col("status") == 200) & F.col("reason").isNull(), F.lit(False))
        judged = replies.withColumn("usable", usable).select(
            *requests.columns, "status", "usable", F.lit(number).alias("tries"),
            F.when(F.col("usable"), F.col("replied_at")).alias("landed_at"), F.when(F.col("usable"), F.col("reply")).alias("body"),
        )
        made.append(written(judged, "quote_replies"))
        waiting = made[-1].filter("NOT usable").select(requests.columns)
        if waiting.isEmpty():
            break
    # a failed try counts only if it was the request's last
    last = [tried.filter("usable").union(tried.filter("NOT usable").join(later.select("request_id"), "request_id", "left_anti").select(tried.columns))
            for tried, later in zip(made, made[1:])]
    return reduce(DataFrame.union, [*last, made[-1]]).select(
        "request_id", "run_at", "chunk", F.array_join("symbols", ",").alias("symbols"), "tries",
        F.when(F.col("usable"), "landed").otherwise("failed").alias("outcome"), "status", "landed_at", "body",
    )


def land(fetched: DataFrame, landing_dir: str) -> None:
    """Append the usable replies to the landing folder that the streaming jobs read."""
    landed = fetched.filter("outcome = 'landed'")
    landed.select(F.col("request_id").alias("payload_id"), "run_at", "landed_at", "chunk", "body").write.mode("append").parquet(landing_dir)
