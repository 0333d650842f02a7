"""Connected components of a table of links, by alternating large and small stars.

Each pass hangs the neighbours of every node under its smallest neighbour, so the links of a
component turn into a star around its smallest node within a few passes. No component is
ever gathered in one task: a node's smallest neighbour comes from a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest of u and all v linked from it."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("w"), F.least("u", "m").alias("m")
    )
    return links.join(smallest, F.col("u") == F.col("w"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_smallest(both)
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    known = _with_smallest(links)
    return (
        known.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(known.select("u", F.col("m").alias("v")))
        .where("u <> v")
        .distinct()
    )


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): label is the component's smallest node.

    Links may repeat, run in either direction, or join a node to itself (such a link says
    nothing and its node is left out unless it has another).
    """
    stars = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u <> v")
        .distinct(),
        "links",
    )
    before = None
    while True:
        now = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        stars = stored(_small_star(_large_star(stars)), "links")
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
