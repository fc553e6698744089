"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (columns ``a``, ``b``).

    ``component_id`` is the smallest id that links lead to.  Each round sends every node to
    the neighbour with the smallest hash and contracts the links, which at least about
    halves them whatever the shape of the graph.  Rounds are written tables: nothing about
    nodes reaches the driver, and a lost executor repeats one round at most.
    """
    moves = []
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))
        best = both.groupBy("a").agg(nearest.alias("m")).select(
            F.col("a").alias("id"), F.least("m", F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id")))["id"].alias("to")
        )
        moves.append(staged(best, "moves"))
        left = moves[-1].select(F.col("id").alias("a"), F.col("to").alias("a_to"))
        right = moves[-1].select(F.col("id").alias("b"), F.col("to").alias("b_to"))
        contracted = links.join(left, "a").join(right, "b").filter("a_to != b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct()
        links = staged(contracted, "links")
        if links.isEmpty():
            break
    found = moves[0]
    for later in moves[1:]:
        step = later.select(F.col("id").alias("to"), F.col("to").alias("_next"))
        found = found.join(step, "to", "left").select("id", F.coalesce("_next", "to").alias("to"))
    smallest = found.groupBy("to").agg(F.min("id").alias("component_id"))
    return found.join(smallest, "to").select("id", "component_id")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``n`` nodes, within one task."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label
