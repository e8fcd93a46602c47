"""Approximate nearest neighbours by largest inner product, from small-world graphs.

Vectors are dealt into shards. Each shard builds a hierarchical navigable small-world graph, stored as
flat arrays of neighbours by layer, and answers all queries; the shards' answers are merged. Equal
vectors are one node, which remembers as many of their ids as a query can ask for.

A graph needs a distance, which the inner product is not. With one more component that gives all
vectors of a shard the same length, and is zero in queries, both agree. That component is held as what it
lacks to the largest length, so that one long vector does not drown the differences between the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.session import stored

SHARD_VECTORS = 12_000
LINKS = 16  # neighbours a node keeps on the upper layers; twice as many on the lowest
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
INSERTS_AT_ONCE = 512
QUERIES_AT_ONCE = 512
LAYER_SHARE = 16  # one node in so many also belongs to the next layer


class Graph:
    """A small-world graph over the rows of ``x``, as if one more component gave them all the same length.

    With M for that length and M - s for a row's component, the closeness of rows i and j is their inner
    product less M * M: x_i @ x_j - M * s_i - M * s_j + s_i * s_j. It is the product of ``asks[i]`` and ``x[j]``.
    """

    def __init__(self, x: np.ndarray, seed: int = 1):
        squares = (x * x).sum(axis=1)
        most = squares.max(initial=0)
        lacks = squares / (np.sqrt(most) + np.sqrt(most - squares))
        scaled, ones = np.sqrt(most) * lacks, np.ones(len(x))
        self.x = np.c_[x, scaled, ones, lacks].astype(np.float32)
        self.asks = np.c_[x, -ones, -scaled, lacks].astype(np.float32)
        random = np.random.default_rng(seed)
        level = np.floor(-np.log(1 - random.random(len(x))) / np.log(LAYER_SHARE)).astype(int)
        self.order = np.argsort(-level, kind="stable")  # the highest nodes go in first
        self.layers: list[np.ndarray] = []
        for layer in range(level.max(initial=0), -1, -1):
            width = LINKS * (2 if layer == 0 else 1)
            self.layers.insert(0, np.full((len(x), width), -1, np.int32))
            self._insert(self.order[:(level >= layer).sum()], width)

    def _insert(self, nodes: np.ndarray, width: int) -> None:
        """Add nodes to the lowest layer so far, in growing portions that search what is already there."""
        links, done = self.layers[0], min(len(nodes), 2 * BUILD_WIDTH)
        self._connect(nodes[:done], np.broadcast_to(nodes[:done], (done, done)), links, width)
        while done < len(nodes):
            some = nodes[done:done + min(INSERTS_AT_ONCE, done)]
            found, _ = self.search(self.asks[some], BUILD_WIDTH, int(nodes[0]))
            near = np.concatenate([found, np.broadcast_to(some, (len(some), len(some)))], axis=1)
            self._connect(some, near, links, width)
            done += len(some)

    def _connect(self, nodes: np.ndarray, near: np.ndarray, links: np.ndarray, width: int) -> None:
        """Link nodes with a varied choice of their candidates, and back."""
        links[nodes] = self._choose(nodes, near, width)
        back: dict[int, list[int]] = {}
        for node, others in zip(nodes.tolist(), links[nodes].tolist()):
            for other in others:
                if other >= 0:
                    back.setdefault(other, []).append(node)
        ends = np.fromiter(back, np.int64, len(back))
        more = np.full((len(ends), max(map(len, back.values()), default=0)), -1, np.int64)
        for i, new in enumerate(back.values()):
            more[i, :len(new)] = new
        for start in range(0, len(ends), QUERIES_AT_ONCE):
            some = ends[start:start + QUERIES_AT_ONCE]
            links[some] = self._choose(some, np.concatenate([links[some], more[start:start + QUERIES_AT_ONCE]], axis=1), width)

    def _choose(self, nodes: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` candidates of each node: near ones first, but not those closer to one already chosen."""
        closeness = np.einsum("nd,nkd->nk", self.asks[nodes], self.x[near])
        near = np.where((near == nodes[:, None]) | (near < 0), -1, near)
        near, closeness = _ranked(near, np.where(near < 0, -np.inf, closeness), 3 * width)
        among = np.einsum("nkd,njd->nkj", self.asks[near], self.x[near])
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            rival = ((among[:, k] > closeness[:, k, None]) & taken).any(axis=1)
            taken[:, k] = ~rival & (near[:, k] >= 0) & (taken.sum(axis=1) < width)
        # The places left go to the nearest of the others.
        rank = np.argsort(np.where(taken, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :width]
        chosen = np.take_along_axis(near, rank, axis=1)
        return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, width: int, start: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nodes nearest to each query on the lowest layer, best first, with their inner products; -1 fills up."""
        at = np.full((len(queries), 1), self.order[0] if start is None else start, np.int64)
        for links in self.layers[:0:-1]:
            at, _ = self._walk(queries, at, links, 4)
        return self._walk(queries, at, self.layers[0], width)

    def _walk(self, queries: np.ndarray, at: np.ndarray, links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all queries at once: each step opens every query's best unopened nodes."""
        close = np.where(at < 0, -np.inf, np.einsum("nd,nkd->nk", queries, self.x[at]))
        at, close = _ranked(at, close, width)
        seen = np.zeros((len(queries), len(self.x) + 1), bool)
        np.put_along_axis(seen, at, True, axis=1)
        opened = np.zeros(at.shape, bool)
        rows = np.arange(len(queries))
        while len(rows):
            best = np.argsort(opened[rows] | (at[rows] < 0), axis=1, kind="stable")[:, :4]
            fresh = ~np.take_along_axis(opened[rows], best, axis=1) & (np.take_along_axis(at[rows], best, axis=1) >= 0)
            rows, best, fresh = rows[fresh.any(axis=1)], best[fresh.any(axis=1)], fresh[fresh.any(axis=1)]
            if not len(rows):
                break
            opened[rows[:, None], best] = True
            new = links[np.where(fresh, at[rows[:, None], best], -1)].reshape(len(rows), -1).astype(np.int64)
            new[np.repeat(~fresh, links.shape[1], axis=1)] = -1
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows[:, None], new]] = -1
            seen[rows[:, None], new] = True
            score = np.where(new < 0, -np.inf, np.einsum("nd,nkd->nk", queries[rows], self.x[new]))
            ids, scores = np.concatenate([at[rows], new], axis=1), np.concatenate([close[rows], score], axis=1)
            flags = np.concatenate([opened[rows], np.zeros(new.shape, bool)], axis=1)
            rank = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            if rank.shape[1] > at.shape[1]:
                room = ((0, 0), (0, rank.shape[1] - at.shape[1]))
                at, close, opened = np.pad(at, room, constant_values=-1), np.pad(close, room, constant_values=-np.inf), np.pad(opened, room)
            at[rows], close[rows] = np.take_along_axis(ids, rank, axis=1), np.take_along_axis(scores, rank, axis=1)
            opened[rows] = np.take_along_axis(flags, rank, axis=1)
        return np.where(np.isneginf(close), -1, at), close


def _ranked(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    rank = np.argsort(-scores, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, rank, axis=1), np.take_along_axis(scores, rank, axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Find the ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have (vec_id, embedding). Returns (query_id, rank from 1, vec_id, score), ties to the smaller
    vec_id; a row is no neighbour of its own id. Vectors that are null, empty, zero, or hold nulls or
    values that are not finite take no part, and vectors of different lengths never meet. Ids that
    repeat with the same vector count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        good = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.select(F.col("vec_id").cast("long"), x.alias("x")).where(good)

    by_vector = Window.partitionBy("x").orderBy("vec_id")
    first_ids = usable(vectors).distinct().withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    nodes = stored(first_ids.groupBy("x").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = stored(usable(queries).distinct(), "queries")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    portions = asked.repartition(max(1, asked.count() // 50_000), "vec_id").withColumn("portion", F.spark_partition_id())
    asked = stored(portions.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))), "query-portions")
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("x"), F.lit(shards)).cast("int"))

    def answer(key: tuple[pa.Scalar, ...], nodes: pa.Table, asked: pa.Table) -> Iterator[pa.Table] | pa.Table:
        found = [_answer(nodes.filter(pc.equal(pc.list_value_length(nodes.column("x")), size)),
                         asked.filter(pc.equal(pc.list_value_length(asked.column("x")), size)), k)
                 for size in pc.unique(pc.list_value_length(asked.column("x"))).to_pylist()]
        return pa.concat_tables([_hits([], [], []), *found])

    hits = nodes.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _hits(query_ids: list, vec_ids: list, scores: list) -> pa.Table:
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.float64())})


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table.column("x")).to_numpy().reshape(table.num_rows, -1)


def _answer(nodes: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The k best ids of one shard for each query."""
    if not nodes.num_rows or not asked.num_rows:
        return _hits([], [], [])
    x, queries = _matrix(nodes), _matrix(asked)
    graph = Graph(x)
    ids, query_ids = nodes.column("ids").to_pylist(), asked.column("vec_id").to_pylist()
    hits: list[tuple[int, int, float]] = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[start:start + QUERIES_AT_ONCE]
        found, _ = graph.search(np.c_[some, np.zeros((len(some), 3))].astype(np.float32), max(SEARCH_WIDTH, 2 * k))
        found = found[:, :2 * k]
        exact = np.where(found < 0, -np.inf, np.einsum("nd,nkd->nk", some, x[found]))
        found, exact = _ranked(found, exact, k + 1)
        for query, row, scores in zip(query_ids[start:], found.tolist(), exact.tolist()):
            own = [(-score, vec_id) for at, score in zip(row, scores) if at >= 0 for vec_id in ids[at] if vec_id != query]
            hits += [(query, vec_id, -score) for score, vec_id in sorted(own)[:k]]
    return _hits(*zip(*hits)) if hits else _hits([], [], [])
