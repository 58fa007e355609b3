"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from adrank.llm.batches import keep


def joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the sets that positions ``a`` and ``b`` belong to; ``roots`` holds each
    position's root, the smallest position of its set, before and after."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (higher := roots[roots] != roots).any():
            roots[higher] = roots[roots[higher]]


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (two long columns).

    The component is one of its nodes.  Randomised contraction: each round every node
    joins the neighbour (or itself) that comes first in that round's random order,
    links are rewritten between the chosen nodes, and a constant share of the nodes
    goes.  A link with a null end or from a node to itself is left out.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    open_ = keep(links.where("a != b").select(both.alias("l")).select("l.*").distinct(), "links")
    rounds: list[DataFrame] = []
    while open_.limit(1).count():
        turn = F.lit(len(rounds))
        order = lambda node: F.struct(F.xxhash64(node, turn).alias("h"), F.col(node).alias("n"))
        chosen = keep(open_.groupBy("a").agg(F.min(order("b")).alias("first"))
                      .select(F.col("a").alias("node"), F.least("first", order("a"))["n"].alias("to")), "contraction")
        rounds.append(chosen)
        ends = [chosen.select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab"]
        open_ = keep(open_.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b")
                     .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not rounds:
        return open_.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].select("node", F.col("to").alias("component"))
    for later in rounds[1:]:
        later = later.select(F.col("node").alias("component"), "to")
        found = found.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
