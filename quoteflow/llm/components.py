"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import session

#: Nodes with more than one in HUBS of all edge ends are joined by broadcast; there are fewer than HUBS of them.
HUBS = 1000


def connected_components(links: DataFrame, links_per_task: int | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: integers).

    Links are rewired to ever smaller neighbours, first those of larger nodes, then those of smaller ones, until
    each component is a star around its smallest node. The number of rounds grows with the logarithm of the
    number of links. Loops and repeated links do no harm; a node that has only loops is left out.
    With ``links_per_task`` the number of tasks follows that of the links; few links then need no shuffles.
    """

    def sized(rows: DataFrame) -> DataFrame:
        return rows.coalesce(now[0] // links_per_task + 1) if links_per_task else rows

    session.shared_dir(links.sparkSession)  # sets the checkpoint folder
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    seen = None
    while (now := _signature(edges)) != seen:
        seen, most = now, 2 * now[0] // HUBS
        both = sized(edges.union(edges.select("low", "high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count("*").alias("n"))
        larger = _join(both.filter("other > node"), least, "node", most).select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = sized(larger).distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("root"), F.count("*").alias("n"))
        smaller = _join(larger, root, "high", most).filter("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = sized(smaller.union(root.select("high", "root"))).distinct().checkpoint()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def _join(edges: DataFrame, nodes: DataFrame, key: str, most: int) -> DataFrame:
    """Join ``nodes`` (with ``n``, the number of their edges) to ``edges`` so that no node's edges meet in one task.

    Edges of nodes with over ``most`` edges stay where they are; only the others are shuffled.
    """
    hubs = F.broadcast(nodes.filter(F.col("n") > most))
    others = edges.join(hubs.select(key), key, "left_anti").join(nodes.filter(F.col("n") <= most), key)
    return edges.join(hubs, key).union(others)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
