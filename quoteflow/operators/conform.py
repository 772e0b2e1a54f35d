"""Typing of a run's kept bars into the declared history types, and the reasons rows fail.

Checks run in a fixed order and a row gets the first that fails: ``bad_date``, ``bad_price``,
``bad_volume``, ``too_long``. A row converts when none fails.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.parse import cents, parse_date, volume_int
from quoteflow.schema import BAR_FIELDS, HISTORY_COLUMNS, MAX_LENGTHS, PRICE_FIELDS

REASONS = ("duplicate_key", "bad_date", "bad_price", "bad_volume", "too_long")


def failure() -> F.Column:
    """The first failing check of a kept, enriched bar, or null when it converts.

    It is read from the typed columns and the texts they were made from, as ``raw_`` columns, so that nothing is typed twice.
    """
    def fits(field: str) -> F.Column:
        return F.col(f"raw_{field}").isNull() | F.col(field).isNotNull()

    too_long = F.lit(False)
    for c, n in MAX_LENGTHS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    return (
        F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(~reduce(and_, map(fits, PRICE_FIELDS)), F.lit("bad_price"))
        .when(~fits("volume"), F.lit("bad_volume"))
        .when(too_long, F.lit("too_long"))
    )


def typed_fields() -> list[F.Column]:
    """The date, prices and volume of a bar, read from their texts."""
    return [
        parse_date(F.col("datetime")).alias("trade_date"),
        *[cents(F.col(p)).alias(p) for p in PRICE_FIELDS],
        volume_int(F.col("volume")).alias("volume"),
    ]


def conform(batch: DataFrame) -> DataFrame:
    """Converted rows of a keyed, enriched batch, in history column order."""
    return classify(batch).where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)


def classify(batch: DataFrame) -> DataFrame:
    """The batch with its failure ``reason`` (null when it converts) and its typed columns.

    The fields are typed in a generator, since a filter on the reason would otherwise type them once more than the columns do.
    """
    raw = [F.col(f).alias(f"raw_{f}") for f in BAR_FIELDS]
    extra = [c for c in batch.columns if c not in {*HISTORY_COLUMNS, *BAR_FIELDS}]
    kept = [c for c in HISTORY_COLUMNS if c in batch.columns and c not in BAR_FIELDS]
    typed = batch.select(*kept, *raw, *extra, F.inline_outer(F.array(F.struct(*typed_fields()))))
    return typed.select(*HISTORY_COLUMNS, *(f"raw_{f}" for f in BAR_FIELDS), *extra, failure().alias("reason"))
