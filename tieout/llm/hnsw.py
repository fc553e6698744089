"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors with one label are dealt to shards of bounded size, each with a graph of its own.
Every vector is then searched for in every shard of its label.  Searches run in step for a
block of queries, so that each hop is a few matrix operations.

Links found are verified in double precision and joined to groups.  A sample of queries per
search is audited against all vectors of the shard; while one of their links is missing, all
beams are widened, and in the end the shard is compared in full.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.components import connected_components, local_components
from tieout.llm.staging import staged
from tieout.llm.vectors import is_finite, matrix

_LINKS = 24  # neighbours kept per node and layer
_BATCH = 256


class Graph:
    """Layers of neighbour lists over unit vectors; -1 fills unused places.

    A vector whose cosine with a node is ``near`` or more is attached to that node and gets
    none of its own.  Otherwise a large group of near copies would fill its neighbour lists
    with itself, and searches from outside could not reach it.
    """

    def __init__(self, vectors: np.ndarray, near: float, beam: int = 32, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        random = np.random.default_rng(seed)
        level = np.minimum((-np.log(1 - random.random(n)) / np.log(_LINKS)).astype(int), 4)
        order = np.argsort(-level, kind="stable")  # higher nodes first, so that an entry point always exists
        self.layers = [np.full((n, _LINKS), -1, np.int32) for _ in range(level.max(initial=0) + 1)]
        self.entry = int(order[0]) if n else -1
        self.node = np.arange(n)
        for at in range(1, n, _BATCH):
            batch = order[at : at + _BATCH]
            ids, found = self.search(self.vectors[batch], beam)
            alike = self.vectors[batch] @ self.vectors[batch].T >= near
            self.node[batch] = np.where(found[:, 0] >= near, ids[:, 0], batch)
            for i in np.flatnonzero(np.triu(alike, 1).any(axis=0) & (found[:, 0] < near)):
                earlier = np.flatnonzero(alike[i, :i] & (self.node[batch[:i]] == batch[:i]))
                if len(earlier):
                    self.node[batch[i]] = batch[earlier[0]]
            batch = batch[self.node[batch] == batch]
            if len(batch):
                self._insert(batch, level[batch], beam)

    def _insert(self, batch: np.ndarray, level: np.ndarray, beam: int) -> None:
        queries = self.vectors[batch]
        start = np.full((len(batch), 1), self.entry)
        for height in range(len(self.layers) - 1, -1, -1):
            ids, _ = self._search_layer(queries, start, self.layers[height], beam if height <= level.max() else 4)
            start = ids[:, :4]
            joining = np.flatnonzero(level >= height)
            if len(joining):
                peers = np.broadcast_to(batch[joining], (len(joining), len(joining)))  # the batch's own nodes are candidates too
                found = np.concatenate([ids[joining], np.where(peers == batch[joining][:, None], -1, peers)], axis=1)
                chosen = self._select(batch[joining], found)
                self.layers[height][batch[joining]] = chosen
                self._link_back(self.layers[height], batch[joining], chosen)

    def _select(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Nearest candidates first, passing over those nearer to one already chosen."""
        near = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        near[candidates < 0] = -np.inf
        order = np.argsort(-near, axis=1)[:, : 2 * _LINKS]
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        points = self.vectors[candidates]
        among = points @ points.transpose(0, 2, 1)
        kept = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            shadowed = (np.where(kept, among[:, c], -np.inf) > near[:, c : c + 1]).any(axis=1)
            kept[:, c] = ~shadowed & (candidates[:, c] >= 0)
        # Chosen ones come first; the nearest of the others fill up the list.
        place = np.argsort(np.where(candidates < 0, 2, ~kept), axis=1, kind="stable")[:, :_LINKS]
        out = np.full((len(nodes), _LINKS), -1, np.int32)
        out[:, : place.shape[1]] = np.take_along_axis(candidates, place, 1)
        return out

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, chosen: np.ndarray) -> None:
        sources, targets = np.repeat(nodes, _LINKS), chosen.ravel()
        used = targets >= 0
        sources, targets = sources[used], targets[used]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        touched, first, count = np.unique(targets, return_index=True, return_counts=True)
        new = np.full((len(touched), count.max(initial=0)), -1, np.int64)
        new[np.repeat(np.arange(len(touched)), count), np.arange(len(targets)) - np.repeat(first, count)] = sources
        for at in range(0, len(touched), _BATCH):
            rows = touched[at : at + _BATCH]
            layer[rows] = self._select(rows, np.concatenate([layer[rows], new[at : at + _BATCH]], axis=1))

    def _search_layer(self, queries: np.ndarray, start: np.ndarray, layer: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, nearest first."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True  # where -1 points
        seen[rows, start] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        width = min(beam, start.shape[1])
        ids[:, :width] = start[:, :width]
        near[:, :width] = np.einsum("qd,qcd->qc", queries, self.vectors[start[:, :width]])
        near[ids < 0] = -np.inf
        done = ids < 0
        hop = min(16, max(2, beam // 16))  # nodes opened at once
        while not done.all():
            opened = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :hop]
            fresh = ~np.take_along_axis(done, opened, 1)
            next_ids = np.where(fresh[:, :, None], layer[np.take_along_axis(ids, opened, 1)], -1).reshape(len(queries), -1)
            np.put_along_axis(done, opened, True, 1)
            next_ids = np.where(seen[rows, next_ids], -1, next_ids)
            seen[rows, next_ids] = True
            next_ids.sort(axis=1)
            next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = -1
            next_ids.sort(axis=1)
            next_ids = next_ids[:, (next_ids < 0).all(axis=0).sum() :]
            next_near = (self.vectors[next_ids] @ queries[:, :, None])[:, :, 0]
            next_near[next_ids < 0] = -np.inf
            ids, near = np.concatenate([ids, next_ids], 1), np.concatenate([near, next_near], 1)
            done = np.concatenate([done, next_ids < 0], 1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            ids, near, done = (np.take_along_axis(x, best, 1) for x in (ids, near, done))
        return ids, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.full((len(queries), 1), self.entry)
        for layer in self.layers[:0:-1]:
            start = self._search_layer(queries, start, layer, 8)[0][:, :4]
        return self._search_layer(queries, start, self.layers[0], beam)


def count_links(
    graph: Graph, exact: np.ndarray, copies: np.ndarray, queries: np.ndarray, least: float, beam: int = 32, audited: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """Groups of linked vectors, and how many nodes every query is linked to.

    ``exact`` holds the graph's vectors in double precision and ``copies`` how many each
    stands for; they follow the queries in the returned group labels.  A linked vector's node
    is at most twice the linking angle away, so searches collect such nodes, and everything
    attached to them is verified in blocks.  For a sample of queries the counts are compared
    with those over all vectors, and beams are widened until they agree.
    """
    wanted, n = queries.astype(np.float32), len(exact)
    sample = np.linspace(0, len(queries) - 1, min(audited, len(queries))).astype(int)
    truth = (queries[sample] @ exact.T >= least) @ copies
    reach = 2 * least * least - 1 - 1e-4 if least > 0.7072 else -1.0  # cosine of twice the angle
    while True:
        pairs = []
        for at in range(0, len(wanted), _BATCH):
            if beam < n:
                ids, near = graph.search(wanted[at : at + _BATCH], beam)
                a, place = np.nonzero(near >= reach)
                pairs.append(np.stack([at + a, len(queries) + ids[a, place]]))
        if beam < n:
            attached = np.stack([len(queries) + np.arange(n), len(queries) + graph.node])
            groups = local_components(len(queries) + n, *np.concatenate([*pairs, attached], axis=1))
        else:  # as wide as the shard: compare in full
            groups = np.zeros(len(queries) + n, int)
        counts, labels = np.zeros(len(queries), np.int64), np.arange(len(groups))
        order = np.argsort(groups, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            cut = np.searchsorted(members, len(queries))
            asked, nodes = members[:cut], members[cut:]
            changed = cut > 0 and len(nodes) > 0
            while changed:  # the smallest label spreads along links
                before = labels[members].copy()
                for at in range(0, cut, 1024):
                    block = asked[at : at + 1024]
                    linked = queries[block] @ exact[nodes - len(queries)].T >= least
                    counts[block] = linked @ copies[nodes - len(queries)]
                    lowest = np.where(linked, labels[nodes], len(groups)).min(axis=1)
                    labels[block] = np.minimum(labels[block], lowest)
                    labels[nodes] = np.minimum(labels[nodes], np.where(linked, labels[block][:, None], len(groups)).min(axis=0))
                changed = not np.array_equal(before, labels[members])
        if beam >= n or (counts[sample] == truth).all():
            return labels, counts
        beam *= 4


def link_vectors(vectors: DataFrame, least: float = 0.93, shard_rows: int = 8192) -> DataFrame:
    """Near-duplicate groups: ``vec_id, n_links, component_id, kept`` for every row.

    Two vectors are linked if their labels are equal and not null and their cosine in
    double precision is ``least`` or more.  ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks that
    vector.  Vectors that are null, empty, all zero or hold null or non-finite numbers, and
    vectors of unequal length, are not linked.  Exact copies are searched for once.
    """
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding")
    whole = rows.filter(usable).withColumn("group", F.xxhash64("label", F.size("embedding")))
    copies = staged(whole.groupBy("group", "label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    shards = copies.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = copies.join(shards, "group").withColumn("shard", F.pmod(F.xxhash64("first"), "shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        exact = matrix(rows["embedding"])
        exact /= np.abs(exact).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        packed = pickle.dumps((rows["first"].to_numpy(), rows["copies"].to_numpy(), exact, Graph(exact, least)))
        return pd.DataFrame({"group": rows["group"].iloc[:1], "shard": rows["shard"].iloc[:1], "graph": [packed]})

    graphs = staged(dealt.groupBy("group", "shard").applyInPandas(build, "group bigint, shard bigint, graph binary"), "graphs")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies, exact, graph = pickle.loads(rows["graph"].iloc[0])
        asked, own, queries, _ = pickle.loads(rows["queries"].iloc[0])
        groups, counts = count_links(graph, exact, copies, queries, least)
        counts -= np.where(np.isin(asked, ids), own, 0)  # a vector is no link of itself
        every = np.concatenate([asked, ids])
        nodes, at = np.unique(every, return_inverse=True)
        roots = nodes[local_components(len(nodes), at, at[groups])]
        out = pd.DataFrame({"id": nodes, "root": roots, "links": 0})
        out.loc[at[: len(asked)], "links"] = counts
        return out[(out["links"] > 0) | (out["id"] != out["root"])]

    blocks = graphs.select("group", F.col("shard").alias("block"), F.col("graph").alias("queries"))
    found = staged(graphs.join(blocks, "group").groupBy("group", "shard", "block").applyInPandas(search, "id bigint, root bigint, links bigint"), "found")
    components = connected_components(found.filter("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id", "left")
    by_copy = copies.join(links, copies["first"] == links["id"], "left").select("group", "label", "embedding", "copies", "first", "links", "component_id")
    members = whole.join(by_copy, ["group", "label", "embedding"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
