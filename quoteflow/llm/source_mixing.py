"""Mixing sources of documents by temperature, without Python on the executors.

Each source's share of all words is raised to an exponent between 0 (all sources alike) and 1 (shares as
they are). The exponent is searched by halving. Weights are scaled so that the source with the lowest rate
is used once and the others more often: no document is lost. A source's fractional repeats are dealt out
block by block, in a random order within each block, up to the block's budget of words.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import stored

BLOCK_DOCUMENTS = 1000
HALVINGS = 5


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def repeats_at(exponent: float, least: float, most: float) -> float:
    """How often the smallest source is repeated while the largest is used once."""
    return (most / least) ** (1 - exponent)


def find_exponent(sources: DataFrame, max_repeats: float, min_entropy: float | None = None) -> float:
    """The exponent for ``sources`` (``source``, ``tokens``), all of which have words.

    Without ``min_entropy``: the flattest mix that repeats no source more than ``max_repeats`` times. With it:
    the mix closest to the present shares whose entropy, as a share of the highest possible, reaches
    ``min_entropy``, as far as ``max_repeats`` lets it.
    """
    size = sources.agg(F.sum("tokens").alias("all"), F.min("tokens").alias("least"), F.max("tokens").alias("most"), F.count("*").alias("n")).first()
    if size["n"] < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(size["all"]))

    def entropies(exponents: list[float]) -> list[float]:
        # with Z = sum p^e, the entropy of p^e / Z is ln Z - e / Z * sum p^e ln p
        sums = [x for e in exponents for x in (F.sum(F.pow(share, F.lit(e))), F.sum(F.pow(share, F.lit(e)) * F.log(share)))]
        row = sources.agg(*(x.alias(f"s{i}") for i, x in enumerate(sums))).first()
        return _entropy(exponents, row, size["n"])

    within = _halve(lambda es: [repeats_at(e, size["least"], size["most"]) <= max_repeats for e in es])
    if min_entropy is None:
        return within
    spread = 1 - _halve(lambda es: [h >= min_entropy for h in entropies([1 - e for e in es])])
    return max(within, spread)


def _entropy(exponents: list[float], row, n: int) -> list[float]:
    return [(log(row[2 * i]) - e / row[2 * i] * row[2 * i + 1]) / log(n) for i, e in enumerate(exponents)]


def _halve(holds: Callable[[list[float]], list[bool]], rounds: int = 5) -> float:
    """The lowest value in 0..1 from which on ``holds`` is true (1 if it never is).

    Each round asks for all midpoints that the next few halvings can visit, so that they take one job.
    """
    low, high, parts = 0.0, 1.0, 2**HALVINGS
    if holds([0.0])[0]:
        return 0.0
    for _ in range(rounds):
        points = [low + (high - low) * i / parts for i in range(1, parts)]
        first = next((i for i, found in enumerate(holds(points)) if found), parts - 1)
        low, high = ([low, *points][first], [*points, high][first])
    return high


def mix_sources(documents: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None, seed: int = 42) -> DataFrame:
    """All columns of ``documents`` plus ``mix``, as :func:`mixed_rows` finds it."""
    return mixed_rows(documents, max_repeats, min_entropy, seed).select("row.*", "mix")


def mixed_rows(documents: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None, seed: int = 42) -> DataFrame:
    """``row``, a struct of all columns of ``documents``, and ``mix``, a struct that says how often to use the row.

    ``mix.copies`` is 1 or more; ``mix.weight`` is the source's share of the mixed words and ``mix.place`` sorts
    the corpus by permuted blocks and permuted documents within them. Null is a source like any other; sources
    without a single word are used once. Repeated rows get the same place and count as often as they occur.
    """
    rows = stored(documents.select("source", "doc_id", _words().alias("n_tokens"), _draw(seed).alias("draw")), "mixing")
    totals = rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n"))
    sources = stored(totals, "mixing_sources")
    worded = sources.filter("tokens > 0")
    exponent = find_exponent(worded, max_repeats, min_entropy)
    most = worded.agg(F.max("tokens")).first()[0] or 1
    repeats = F.when(F.col("tokens") > 0, F.pow(F.lit(float(most)) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    rated = sources.withColumn("repeats", repeats)
    mixed = rated.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 1.0
    rates = stored(
        rated.select(
            F.col("source").alias("of"),
            F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"),
            "repeats",
            (F.col("tokens") * F.col("repeats") / F.lit(mixed)).alias("weight"),
        ),
        "mixing_rates",
    )

    def with_block(df: DataFrame, draw: Column) -> DataFrame:
        return df.join(rates, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("block", F.pmod(draw, F.col("blocks")))

    whole = Window.partitionBy("source", "block")
    sofar = whole.orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a document goes in if at least half of it fits the budget that is left
    fits = F.sum("n_tokens").over(sofar) - F.col("n_tokens") / 2 <= F.sum("n_tokens").over(whole) * (F.col("repeats") - F.floor("repeats"))
    cutoffs = stored(
        with_block(rows, F.col("draw"))
        .withColumn("extra", fits & (F.col("repeats") > F.floor("repeats")))
        .groupBy(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"))
        .agg(F.max(F.when(F.col("extra"), F.col("draw"))).alias("cutoff")),
        "mixing_cutoffs",
    )
    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "source", _draw(seed).alias("draw"), _words().alias("n_tokens"))
    extra = F.coalesce(F.col("draw") <= F.col("cutoff"), F.lit(False)).cast("int")
    return (
        with_block(packed, F.col("draw"))
        .join(cutoffs, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")), "left")
        .select(
            "row",
            F.struct(
                (F.floor("repeats").cast("int") + extra).alias("copies"),
                "n_tokens",
                "weight",
                F.struct(F.xxhash64(F.lit(seed), "source", "block").alias("block"), "draw").alias("place"),
            ).alias("mix"),
        )
    )


def repeat_documents(documents: DataFrame, max_repeats: float = 2.0) -> DataFrame:
    """The mixed corpus itself: each row of ``documents`` as often as the mix uses it."""
    copies = F.explode(F.sequence(F.lit(1), F.col("mix.copies")))
    return mixed_rows(documents, max_repeats).select("row", copies).select("row.*")
