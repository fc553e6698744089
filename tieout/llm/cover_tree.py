"""Exact top-k search by inner product with two cover trees.

Vectors and queries are each indexed by a tree whose nodes hold a centre and the radius that
covers everything below.  For a group of queries and a node of vectors, the centres' product
and both radii bound every score between them.  A pair whose bound is below the worst k-th
score within the group is passed over, with all that lies below it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.staging import staged
from tieout.llm.vectors import is_finite, matrix


class Tree(NamedTuple):
    """Node ``i`` covers ``members[i]`` within ``radius[i]`` of ``centre[i]``."""

    centre: np.ndarray
    radius: np.ndarray
    children: list[np.ndarray]
    members: list[np.ndarray]


def cover_tree(points: np.ndarray, leaf: int = 32) -> Tree:
    """Split each node by centres that lie apart by half its radius and cover it within that."""
    centre, radius, children, members = [], [], [], []

    def add(inside: np.ndarray, middle: np.ndarray, reach: float) -> int:
        centre.append(middle)
        radius.append(reach)
        members.append(inside)
        children.append(np.zeros(0, int))
        return len(centre) - 1

    middle = points.mean(axis=0)
    waiting = [add(np.arange(len(points)), middle, float(np.sqrt(((points - middle) ** 2).sum(axis=1)).max()))]
    while waiting:
        node = waiting.pop()
        inside, reach = members[node], radius[node]
        if len(inside) <= leaf or reach == 0:
            continue
        own = points[inside]
        distance, nearest, centres = np.full(len(inside), np.inf), np.zeros(len(inside), int), 0
        most = max(2, int(np.sqrt(len(inside))))  # wide data needs many centres; the rest waits for the next level
        while centres < most and distance.max() > reach / 2:
            to_new = np.sqrt(((own - own[distance.argmax()]) ** 2).sum(axis=1))
            nearest[to_new < distance] = centres
            distance = np.minimum(distance, to_new)
            centres += 1
        groups = [np.flatnonzero(nearest == c) for c in range(centres)]
        below = []
        for group in filter(len, groups):
            middle = own[group].mean(axis=0)
            below.append(add(inside[group], middle, float(np.sqrt(((own[group] - middle) ** 2).sum(axis=1)).max())))
        children[node] = np.array(below)
        waiting += below if len(below) > 1 else []
    return Tree(np.array(centre), np.array(radius), children, members)


def top_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best points, its own id aside; unused places have the smallest score there is.

    Ties go to the smaller id.  All components are whole numbers.
    """
    asked, stored = cover_tree(queries), cover_tree(points)
    small = np.abs(queries).max() * np.abs(points).max() * points.shape[1] < 2**53
    kind = np.float64 if small else np.int64  # products are exact either way
    left, right = queries.astype(kind), points.astype(kind)
    best, best_ids = np.full((len(queries), k), np.iinfo(np.int64).min), np.full((len(queries), k), -1)
    norm = lambda x: np.sqrt((x**2).sum(axis=-1))
    stored_norm = norm(stored.centre)

    def bounds(group: int, nodes: np.ndarray) -> np.ndarray:
        middle, reach = asked.centre[group], asked.radius[group]
        bound = stored.centre[nodes] @ middle + norm(middle) * stored.radius[nodes] + reach * (stored_norm[nodes] + stored.radius[nodes])
        return bound + 1e-9 * (np.abs(bound) + 1) + 1e-6 * (norm(middle) + reach)

    def visit(group: int, nodes: np.ndarray) -> None:
        members = asked.members[group]
        if len(asked.children[group]):
            nodes = nodes[bounds(group, nodes) >= best[members, -1].min()]
            for child in asked.children[group]:
                visit(child, nodes)
            return
        while len(nodes):
            bound = bounds(group, nodes)
            keep = bound >= best[members, -1].min()
            nodes = nodes[keep][np.argsort(-bound[keep])]
            now, nodes = nodes[:16], nodes[16:]
            leaves = [stored.members[i] for i in now if not len(stored.children[i])]
            nodes = np.concatenate([nodes, *(stored.children[i] for i in now)]).astype(int)
            if leaves:
                found = np.concatenate(leaves)
                score = np.concatenate([best[members], (left[members] @ right[found].T).astype(np.int64)], axis=1)
                named = np.concatenate([best_ids[members], np.broadcast_to(ids[found], (len(members), len(found)))], axis=1)
                own = named == query_ids[members][:, None]
                score[own], named[own] = np.iinfo(np.int64).min, -1
                order = np.lexsort((named, -score.astype(np.float64) if small else ~score), axis=1)[:, :k]
                best[members], best_ids[members] = np.take_along_axis(score, order, 1), np.take_along_axis(named, order, 1)

    visit(0, np.array([0]))
    return best, best_ids


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every query.

    Both tables have ``vec_id`` and ``embedding``, arrays of whole numbers.  A query's own
    ``vec_id`` is no candidate; ties go to the smaller ``vec_id``; with fewer candidates all
    are returned.  Null and empty vectors and vectors with null components take no part,
    and vectors are compared with those of equal length.  Other columns are ignored.

    Rows are packed into blocks of about ``block_rows``, and every block of queries meets
    every block of vectors.  Only each pair's best ``k`` go on to be merged.
    """

    def blocks(df: DataFrame, block: str, label: str) -> DataFrame:
        rows = df.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull()))
        rows = rows.select("vec_id", "embedding", F.size("embedding").alias("width"))
        parts = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
        dealt = rows.join(parts, "width").withColumn(block, F.pmod(F.xxhash64("vec_id"), "parts"))
        return staged(dealt.groupBy("width", block).agg(F.collect_list(F.struct("vec_id", "embedding")).alias(label)), label)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for label in ("queries", "vectors"):
            items = rows[label].iloc[0]
            sides += [np.stack([np.asarray(x["embedding"], np.int64) for x in items]), np.array([x["vec_id"] for x in items])]
        asked, query_ids, points, ids = sides
        score, named = top_scores(asked.astype(np.float64), query_ids, points.astype(np.float64), ids, k)
        found = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": named.ravel(), "score": score.ravel()})
        return found[found["score"] != np.iinfo(np.int64).min]  # an id may be -1, too

    pairs = blocks(queries, "query_block", "queries").join(blocks(vectors, "block", "vectors"), "width")
    found = pairs.groupBy("width", "query_block", "block").applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
