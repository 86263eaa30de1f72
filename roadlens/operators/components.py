"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import write_stage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) the smallest node it can reach, as ``node`` and ``component``.

    Every node points at the smallest neighbour it knows, and hands that
    neighbour on to its other neighbours, by turns to the larger and to the
    smaller ones, until nothing changes (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The number of passes grows
    with the logarithm of the longest chain. Each pass is written to the
    checkpoint folder. Links with a NULL end and links of a node to itself
    count for nothing; repeated links count once. Nodes may be of any type
    that Spark can order.
    """
    edges = write_stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        edges = write_stage(_to_smaller(_to_larger(edges)), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    # Every component is now a star around its smallest node.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
