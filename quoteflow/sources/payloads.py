"""Landed quote responses: parsing, classification, quarantine and flattening.

A response body is one JSON object keyed by symbol; each entry normally holds ``values``, an array
of bars whose six fields are text. One rule holds for bodies of any size: of a key or field that is
repeated the last value counts, and nothing may follow the object. Bad input is told apart as:

* ``not_json``: the body is not a JSON object (truncated text included);
* ``not_keyed_by_symbol``: some top-level value is not an object, as in a whole-response error;
* ``no_values``: an entry of a usable response without a ``values`` array.

Nothing here shuffles a body: copies of a response (same ``payload_id``) are removed after the
small per-response or per-bar columns are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.schema import BAR_FIELDS, BAR_TYPE, ENTRY_TYPE

#: Standard JSON, with texts of any length.
JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def _with_keys(payloads: DataFrame, name: str, value_type: str) -> DataFrame:
    """Add ``name``: the body's keys with their last values as ``value_type``; null if it isn't one object or a value doesn't fit.

    Spark's reader stops after the first value and would ignore what follows. So the body is read as the first element
    of an array whose second and last one is a seal that no body holds by chance. The reader keeps repeated keys. Each
    step is a column of its own, so that a body is read only once.
    """
    seal, read = F.xxhash64("body").cast("string"), F.col(name)
    array = F.concat(F.lit("["), "body", F.lit(',{"'), seal, F.lit('":null}]'))
    sealed = payloads.withColumn(name, F.from_json(array, f"array<map<string, {value_type}>>", JSON)).withColumn(
        name, F.when((F.size(read) == 2) & F.map_contains_key(read[1], seal), read[0])
    )
    keys, names = F.map_keys(read), F.array_distinct(F.map_keys(read))
    last = F.transform(names, lambda k: F.element_at(F.reverse(F.map_values(read)), F.array_position(F.reverse(keys), k).cast("int")))
    return sealed.withColumn(name, F.when(F.size(names) == F.size(keys), read).otherwise(F.map_from_arrays(names, last)))


def _entry(text: Column) -> Column:
    """An entry from its text; elements of ``values`` that are not objects become bars without fields."""
    entry = F.from_json(text, ENTRY_TYPE, JSON)
    any_values = F.from_json(text, "struct<values: array<string>>", JSON)["values"]
    return F.struct(F.coalesce(entry["values"], F.transform(any_values, lambda v: F.from_json(v, BAR_TYPE, JSON))).alias("values"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``entries`` (map of symbol to entry struct, null unless usable) and ``reason`` (null when usable)."""
    parsed = _with_keys(_with_keys(payloads, "__texts", "string"), "__objects", "struct<>")
    keyed = F.forall(F.map_values("__objects"), lambda e: e.isNotNull())
    reason = F.when(F.col("__texts").isNull(), "not_json").when(~F.coalesce(keyed, F.lit(False)), "not_keyed_by_symbol")
    entries = F.when(F.col("reason").isNull(), F.transform_values("__texts", lambda k, v: _entry(v)))
    return parsed.withColumn("reason", reason).withColumn("entries", entries).drop("__texts", "__objects", "body")


def classify_payloads(parsed: DataFrame) -> DataFrame:
    """One row per distinct response: usable or not, with its entry and bar counts."""
    valid = F.col("reason").isNull()
    bars = F.aggregate(
        F.map_values("entries"),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.coalesce(F.size(e["values"]).cast("bigint"), F.lit(0)),
    )
    out = parsed.select(
        "payload_id",
        "run_at",
        "landed_at",
        "chunk",
        valid.alias("valid"),
        "reason",
        F.when(valid, F.size("entries")).alias("entries"),
        F.when(valid, bars).alias("bars"),
    )
    return out.dropDuplicates(["payload_id"])


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Every rejected response (symbol null) and every entry without a ``values`` array."""
    responses = parsed.where(F.col("reason").isNotNull()).select(
        "payload_id", "run_at", F.lit(None).cast("string").alias("symbol"), "reason"
    )
    entries = (
        parsed.where(F.col("reason").isNull())
        .select("payload_id", "run_at", F.explode("entries").alias("symbol", "entry"))
        .where(F.col("entry")["values"].isNull())
        .select("payload_id", "run_at", "symbol", F.lit("no_values").alias("reason"))
    )
    return responses.unionByName(entries).dropDuplicates(["payload_id", "symbol"])


def flatten_payloads(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """One raw text row per bar of every usable entry, tagged with symbol and position.

    With ``dedupe=False`` copies of a response are kept; the bar resolution removes them in the
    shuffle it needs anyway. Missing bars are filtered after the explosion: a filter before it would parse each body twice.
    """
    entries = parsed.select("payload_id", "run_at", "chunk", F.explode_outer("entries").alias("symbol", "entry"))
    bars = entries.select(
        "payload_id", "run_at", "chunk", "symbol", F.posexplode_outer("entry.values").alias("bar_pos", "bar")
    ).where("bar_pos IS NOT NULL")
    bars = bars.select("payload_id", "run_at", "chunk", "symbol", "bar_pos", *[F.col("bar")[f].alias(f) for f in BAR_FIELDS])
    return bars.dropDuplicates(["payload_id", "symbol", "bar_pos"]) if dedupe else bars
