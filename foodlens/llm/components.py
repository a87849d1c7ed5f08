"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, functions as F

from foodlens.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node that an edge ``(a, b)`` of long
    ids names; the component's id is its smallest node.

    In each round every node moves to the smallest node next to it, and the edges
    are redrawn between the nodes that are left.  Smallest is read in another
    order each round, so chains shrink as fast as stars; a round always removes
    at least one node of each component.  A node's neighbours are reduced to their
    smallest within each task first, so hubs do no harm.  Null ends are ignored.
    """
    edges = staged(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct())
    orders = random.Random(7)
    steps, order = [], 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = F.min(F.col("b").bitwiseXOR(F.lit(order)))
        step = staged(both.groupBy(F.col("a").alias("node")).agg(smallest.alias("next")).select(
            "node", F.least("next", F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)).alias("next")))
        steps.append(step)
        moved = edges
        for end in ("a", "b"):
            moved = moved.join(step.select(F.col("node").alias(end), F.col("next").alias(f"{end}_next")), end)
        edges = staged(moved.select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b"))
                       .where("a != b").distinct())
        order = orders.getrandbits(62)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("next"), F.col("next").alias("last"))
        found = steps.pop().join(later, "next", "left").select(
            "node", F.coalesce("last", "next").alias("next"))
    found = staged(found)
    ids = found.groupBy("next").agg(F.min("node").alias("component_id"))
    return found.join(ids, "next").select("node", "component_id")
