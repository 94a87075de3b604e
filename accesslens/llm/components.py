"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each node with the smallest node it is connected to.

    ``links`` has columns ``a`` and ``b`` of one sortable type.  Returns
    ``node`` and ``component`` for every linked node that is not itself the
    smallest of its component.

    Distributed union-find by alternating stars: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones, until each
    component is one star around its smallest node.  The number of turns grows
    with the logarithm of a component's size, and nothing but a count and a
    checksum comes to the driver.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where("node != component")
        .distinct(),
        "components",
    )
    state = _checksum(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("component", "node"))
    lowest = both.groupBy("node").agg(F.least(F.min("component"), "node").alias("low"))
    return (
        both.join(lowest, "node")
        .where("component > node")
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = edges.join(lowest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return moved.where("node != component").union(lowest).distinct()
