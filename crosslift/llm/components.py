"""Connected components of a graph given as links, by randomised contraction.

Each round, every node moves to the smallest of itself and its neighbours in an order drawn
anew for the round; links are then rewritten to the nodes moved to. A constant share of the
nodes disappears per round, so long chains need few rounds, and a node with very many links
is only ever the key of a pre-aggregated minimum or of a join whose large partitions Spark
splits.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.llm.tables import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b): the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def components(links: DataFrame, job: str) -> DataFrame:
    """(node, representative) for every node of `links`, whose two columns a and b are longs.

    Nodes have the same representative exactly when links connect them. A link of a node
    with itself is allowed; no links give no rows.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), f"{job}-links")
    steps: list[DataFrame] = []
    draw = random.Random(42)
    while not links.isEmpty():
        order = F.lit(draw.getrandbits(63))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.col("b").bitwiseXOR(order)).alias("m"))
        step = stored(nearest.select("node", F.least("m", F.col("node").bitwiseXOR(order)).bitwiseXOR(order).alias("head")), f"{job}-step")
        steps.append(step)
        moved = (
            links.join(step.toDF("a", "head_a"), "a")
            .join(step.toDF("b", "head_b"), "b")
            .where("head_a <> head_b")
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b"))
        )
        links = stored(moved.distinct(), f"{job}-links")
    if not steps:
        return links.toDF("node", "representative")
    found = steps.pop().toDF("node", "representative")
    while steps:
        later = found.toDF("head", "representative")
        found = stored(
            steps.pop().join(later, "head", "left").select("node", F.coalesce("representative", "head").alias("representative")),
            f"{job}-found",
        )
    return found


def smallest_members(classes: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """(node, component_id): the smallest first_id of all nodes that links connect with the node.

    `classes` has every node once, a long, and its first_id; nodes may be without links.
    """
    groups = components(links, job)
    placed = classes.select("node", "first_id").join(groups, "node", "left")
    placed = stored(placed.select("node", "first_id", F.coalesce("representative", "node").alias("representative")), f"{job}-placed")
    smallest = stored(placed.groupBy("representative").agg(F.min("first_id").alias("component_id")), f"{job}-smallest")
    return stored(placed.join(smallest, "representative").select("node", "component_id"), f"{job}-members")
