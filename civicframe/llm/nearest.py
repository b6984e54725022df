"""Approximate nearest neighbours by one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical
graph, stored as flat arrays of neighbour numbers: in every layer a node links
to diverse close nodes among those inserted before it, and they link back. A
query walks down the layers of every shard, and the shards' findings are merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.session import materialize

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
LINKS = 24  # per node in upper layers; the lowest layer has twice as many
CANDIDATES = 96  # close nodes from which diverse links are chosen
SEARCH_WIDTH = 192  # best nodes that a search of the lowest layer keeps


def _diverse(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, links: int) -> np.ndarray:
    """Per node up to ``links`` candidates, nearest first, each nearer to the node than to those already chosen.

    -1 marks missing candidates and unused places.
    """
    out = np.full((len(nodes), links), -1, np.int32)
    for lo in range(0, len(nodes), 256):
        some = candidates[lo : lo + 256]
        close = np.einsum("ncd,nd->nc", vectors[some], vectors[nodes[lo : lo + 256]])
        close[some < 0] = -np.inf
        order = np.argsort(-close, axis=1, kind="stable")
        some, close = np.take_along_axis(some, order, 1), np.take_along_axis(close, order, 1)
        among = vectors[some] @ vectors[some].transpose(0, 2, 1)
        nearest_chosen = np.full(some.shape, -np.inf, np.float32)
        used = np.zeros(len(some), np.int64)
        for c in range(some.shape[1]):
            take = np.flatnonzero((close[:, c] > nearest_chosen[:, c]) & (used < links))
            out[lo + take, used[take]] = some[take, c]
            used[take] += 1
            nearest_chosen[take] = np.maximum(nearest_chosen[take], among[take, c])
    return out


def _layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of every node when nodes are inserted in order, each linking to diverse earlier ones."""
    n = len(vectors)
    width = min(CANDIDATES, n)
    earlier = np.full((n, width), -1, np.int32)
    for lo in range(0, n, 1024):
        rows = np.arange(lo, min(lo + 1024, n))
        close = vectors[rows] @ vectors[: rows[-1] + 1].T
        close[np.arange(rows[-1] + 1) >= rows[:, None]] = -np.inf
        top = np.argpartition(-close, min(width, close.shape[1]) - 1, axis=1)[:, :width]
        earlier[rows, : top.shape[1]] = np.where(np.isfinite(np.take_along_axis(close, top, 1)), top, -1)
    forward = _diverse(vectors, np.arange(n), earlier, links // 2)
    # Links back: the closest ones that fit beside a node's own links, and again the diverse ones among all.
    source, place = np.nonzero(forward >= 0)
    target = forward[source, place]
    order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    room = CANDIDATES - forward.shape[1]
    back = np.full((n, room), -1, np.int32)
    back[target[rank < room], rank[rank < room]] = source[rank < room]
    return _diverse(vectors, np.arange(n), np.concatenate([forward, back], axis=1), links)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the lowest up. A layer holds the first nodes of the one below, one in ``LINKS``."""
    layers, n = [_layer(vectors, 2 * LINKS)], len(vectors) // LINKS
    while n > 1:
        layers.append(_layer(vectors[:n], LINKS))
        n //= LINKS
    return layers


def _walk(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best nodes found per query, best first, for all queries in step. -1 fills free places."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(layer) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    best = np.full((len(queries), width), -1, np.int32)
    best[:, : start.shape[1]] = start[:, :width]
    score = np.where(best >= 0, np.einsum("qwd,qd->qw", vectors[best], queries), -np.inf)
    seen[rows, best] = True
    done = best < 0
    while not done.all():
        # Follow the four best nodes not yet followed.
        active = np.flatnonzero(~done.all(axis=1))
        waiting = np.where(done[active], -np.inf, score[active])
        pick = np.argpartition(-waiting, min(4, width - 1), axis=1)[:, :4]
        ready = np.isfinite(np.take_along_axis(waiting, pick, 1))
        done[active[:, None], pick] = True
        near = np.where(ready[:, :, None], layer[best[active[:, None], pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[active[:, None], near], -1, near)
        seen[active[:, None], near] = True
        found = np.where(near >= 0, np.einsum("qwd,qd->qw", vectors[near], queries[active]), -np.inf)
        nodes = np.concatenate([best[active], near], axis=1)
        scores = np.concatenate([score[active], found], axis=1)
        followed = np.concatenate([done[active], near < 0], axis=1)
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        best[active], score[active] = np.take_along_axis(nodes, top, 1), np.take_along_axis(scores, top, 1)
        done[active] = np.take_along_axis(followed, top, 1)
    return np.take_along_axis(best, np.argsort(-score, axis=1, kind="stable"), 1)


def starting_points(layer: np.ndarray) -> np.ndarray:
    """Nodes from which links lead to every node. Choosing diverse links can leave nodes that no other links to."""
    reached, starts = np.zeros(len(layer) + 1, bool), []
    reached[-1] = True  # stands for -1
    while not reached.all():
        new = np.array([np.argmin(reached)])
        starts.append(new[0])
        while len(new):
            reached[new] = True
            near = np.unique(layer[new])
            new = near[~reached[near]]
    return np.array(starts, np.int32)


def search_graph(
    vectors: np.ndarray, layers: Sequence[np.ndarray], starts: np.ndarray, queries: np.ndarray, width: int = SEARCH_WIDTH
) -> np.ndarray:
    """Nodes near each query, best first, by inner product; all nodes if there are no more than ``width``."""
    if len(vectors) <= width:
        start = np.tile(np.arange(len(vectors), dtype=np.int32), (len(queries), 1))
    else:
        start = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(layers[1:]):
            start = _walk(vectors, layer, queries, start, min(16, len(layer)))
        others = np.tile(starts, (len(queries), 1))
        start = np.hstack([start, np.where((others[:, :, None] == start[:, None]).any(axis=2), -1, others)])
    return _walk(vectors, layers[0], queries, start, min(max(width, start.shape[1]), len(vectors)))


def _same_length(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate that makes all vectors equally long, so that the largest product is also the nearest."""
    squares = (vectors * vectors).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def usable(vector: Column) -> Column:
    """False for vectors that are NULL, zero, or hold NULL or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(embeddings: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``dims, shard, ids, vectors, layers, starts`` per shard, stored in the shared folder.

    Equal vectors are one node with the ``k + 1`` smallest of their ids; no
    other can be among the ``k`` nearest of anything. Rows without ``vec_id`` are
    left out. Arrays are stored as bytes.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    nodes = materialize(rows.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, math.ceil(nodes.count() / shard_vectors))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).withColumn("dims", F.size("vector"))

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.take(pa.array(np.argsort([ids[0].as_py() * 0x9E3779B97F4A7C15 % (1 << 64) for ids in shard["ids"]], kind="stable")))
        vectors = shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        layers = build_graph(_same_length(vectors))
        return pa.table(
            {
                "dims": shard["dims"][:1],
                "shard": shard["shard"][:1],
                "ids": pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                "vectors": pa.array([vectors.tobytes()]),
                "layers": pa.array([[layer.tobytes() for layer in layers]], pa.list_(pa.binary())),
                "starts": pa.array([starting_points(layers[0]).tobytes()]),
            }
        )

    schema = "dims int, shard int, ids array<array<long>>, vectors binary, layers array<binary>, starts binary"
    return materialize(nodes.groupBy("dims", "shard").applyInArrow(build, schema), "vector-index")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every query, never itself.

    ``embeddings`` and ``queries`` have ``vec_id`` and ``embedding``. Nearness
    is the inner product in double precision, equal scores go by ``vec_id``.
    Unusable vectors and rows without ``vec_id`` take no part, and vectors of
    different dimensions never meet.
    """
    index = build_index(embeddings, k, shard_vectors)
    asked = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("query"), F.size("embedding").alias("dims")
    )
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    # Every shard meets every block of queries, one pair to a task.
    asked = asked.join(F.broadcast(index.select("dims", F.col("shard").alias("target"))), "dims")
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(shard) and len(block):
            ids = shard["ids"][0].as_py()
            vectors = np.frombuffer(shard["vectors"][0].as_buffer()).reshape(len(ids), -1)
            layers = [np.frombuffer(x.as_buffer(), np.int32) for x in shard["layers"][0].values]
            sizes = [len(ids)]
            while sizes[-1] // LINKS > 1:
                sizes.append(sizes[-1] // LINKS)
            layers = [x.reshape(n, -1) for x, n in zip(layers, sizes, strict=True)]
            starts = np.frombuffer(shard["starts"][0].as_buffer(), np.int32)
            even = _same_length(vectors)
            asked = block["query"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
            flat = np.hstack([asked, np.zeros((len(asked), 1))]).astype(np.float32)
            for lo in range(0, len(asked), 512):
                near = search_graph(even, layers, starts, flat[lo : lo + 512], max(SEARCH_WIDTH, 2 * k + 1))[:, : 2 * k + 1]
                for query, query_id, nodes in zip(asked[lo:], block["query_id"][lo:].to_pylist(), near, strict=False):
                    nodes = nodes[nodes >= 0]
                    scores = (vectors[nodes] * query).sum(axis=1)
                    pairs = [(-s, i) for s, n in zip(scores.tolist(), nodes.tolist(), strict=True) for i in ids[n] if i != query_id]
                    found += [(query_id, i, -s) for s, i in sorted(pairs)[:k]]
        columns = zip(*found, strict=True) if found else ((), (), ())
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)]
        return pa.table(arrays, names=["query_id", "vec_id", "score"])

    pairs = index.groupBy("dims", "shard", "block").cogroup(asked.groupBy("dims", "target", "block"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
