"""Approximate nearest neighbours by small-world graphs, one per shard.

Distinct vectors are dealt at random into shards of bounded size. Each shard
gets a hierarchical navigable small-world graph, stored as one flat array of
neighbour positions per vector and layer. A task holds one shard and streams
the queries through it, and the shards' results are merged.

The measure is the inner product. Inside a shard, vectors get one more
component that makes them equally long, which turns the largest inner product
into the smallest distance, so the graph can be built for any lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from loanlens.session import materialize

#: Expected vectors a shard.
SHARD_VECTORS = 16_384
#: Tasks wanted for each core. Only while there are fewer shards than that are
#: shards copied, each copy taking a share of the queries.
TASKS_A_CORE = 2
#: Links a vector keeps from its nearest ones; with links back, twice as many.
LINKS = 24
#: Nearest vectors looked at to choose links, and kept while searching.
CANDIDATES = 64
SEARCH_WIDTH = 128
#: Vectors expanded at once in a search step, and queries searched together.
EXPAND = 4
TOGETHER = 128


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: int = 21) -> DataFrame:
    """Store the graphs of all usable vectors.

    Null, all-zero and partly null or non-finite vectors take no part. Equal
    vectors are one node that lists its keep smallest ids. Returns one row a
    node: ``shard``, ``place``, ``vector``, ``ids`` and ``links``, the neighbour
    positions layer by layer. Shards hold vectors of one length only.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    rank = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    nodes = materialize(usable.withColumn("rank", rank).where(F.col("rank") <= keep)
                        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")]).drop_columns("first")
        data = np.array(table.column("vector").to_pylist(), np.float32)
        return (table.append_column("place", pa.array(np.arange(len(data)), pa.int32()))
                .append_column("links", pa.array(build_graph(data), pa.list_(pa.list_(pa.int32()))))
                .select(["shard", "place", "vector", "ids", "links"]))

    return materialize(
        dealt.withColumn("first", F.col("ids")[0]).groupBy("shard").applyInArrow(
            build, "shard string, place int, vector array<float>, ids array<long>, links array<array<int>>"), "graphs")


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
            .where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0)))


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The k nearest indexed vectors of every query, its own id left out.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    inner product in double precision; ties go to the smaller id. The index must
    keep at least k + 1 ids a node. Unusable query vectors give no rows.
    """
    asked = materialize(usable_vectors(queries, id_col, vector_col), "queries")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("key"))
    distinct = materialize(distinct, "questions")
    number = F.split_part("shard", F.lit("-"), F.lit(2)).cast("int")
    n_shards = (index.agg(F.max(number)).first()[0] or 0) + 1
    copies = -(-TASKS_A_CORE * index.sparkSession.sparkContext.defaultParallelism // n_shards)
    nodes = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    # Every shard with vectors of a query's length answers it.
    asking = distinct.withColumn("copy", F.pmod(F.xxhash64("key"), F.lit(copies)).cast("int")).withColumn(
        "shard", F.explode(F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda i: F.concat_ws("-", F.size("vector"), i))))
    # Sorted, a shard's vectors come before the queries that it answers.
    met = (nodes.unionByName(asking, allowMissingColumns=True).repartition(n_shards * copies, "shard", "copy")
           .sortWithinPartitions("shard", "copy", F.asc_nulls_last("place")))
    found = met.mapInArrow(lambda batches: _answers(batches, k + 1), "key long, near long, score double")
    order = [F.desc("score"), F.asc("near")]
    merged = (found.withColumn("r", F.row_number().over(W.partitionBy("key").orderBy(*order)))
              .where(F.col("r") <= k + 1).drop("r"))
    answers = asked.join(distinct, "vector").select(F.col("id").alias("query_id"), "key").join(merged, "key")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(*order))
    return (answers.where("near != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("near").alias(id_col), "score"))


def _answers(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Hold one shard at a time and answer the queries that follow its vectors."""
    held, parts, shard = None, [], None
    for batch in batches:
        owner = list(zip(batch.column("shard").to_pylist(), batch.column("copy").to_pylist()))
        asks = np.array(batch.column("place").is_null())
        starts = [i for i in range(len(owner)) if i == 0 or owner[i] != owner[i - 1] or asks[i] != asks[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(owner)]):
            if owner[start] != held:
                held, parts, shard = owner[start], [], None
            part = batch.slice(start, end - start)
            if not asks[start]:
                parts.append(part)
                continue
            if parts:
                shard, parts = _Shard(pa.Table.from_batches(parts)), []
            if shard is not None:
                yield shard.answer(part, k)


class _Shard:
    """One shard's vectors and graph, ready for searching."""

    def __init__(self, nodes: pa.Table):
        self.data = np.array(nodes.column("vector").to_pylist(), np.float32)
        self.members = nodes.column("ids").to_pylist()
        self.layers, self.entry = graph_layers(nodes.column("links").to_pylist())

    def answer(self, asking: pa.RecordBatch, k: int) -> pa.RecordBatch:
        keys, ids, scores = [], [], []
        wanted = np.array(asking.column("vector").to_pylist(), np.float32)
        found = search_graph(self.data, self.layers, self.entry, wanted, k)
        for key, question, near in zip(asking.column("key").to_pylist(), wanted, found):
            near = near[near >= 0]
            exact = self.data[near].astype(np.float64) @ question.astype(np.float64)
            best = sorted((-s, i) for s, at in zip(exact.tolist(), near.tolist()) for i in self.members[at])[:k]
            keys += [key] * len(best)
            ids += [i for _, i in best]
            scores += [-s for s, _ in best]
        return pa.record_batch({"key": pa.array(keys, pa.int64()), "near": pa.array(ids, pa.int64()),
                                "score": pa.array(scores, pa.float64())})


def _level_out(data: np.ndarray) -> np.ndarray:
    """Add the component that gives all vectors the length of the longest."""
    squares = np.einsum("nd,nd->n", data, data, dtype=np.float64)
    return np.column_stack([data, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def build_graph(data: np.ndarray, seed: int = 3) -> list[list[list[int]]]:
    """Neighbour positions of every vector in each of its layers, bottom first."""
    level = np.random.default_rng(seed).geometric(1 - 1 / LINKS, len(data)) - 1
    points, graph = _level_out(data), [[] for _ in range(len(data))]
    for layer in range(level.max() + 1):
        own = np.flatnonzero(level >= layer)
        for node, near in zip(own.tolist(), _link_layer(points[own])):
            graph[node].append(own[near].tolist())
    return graph


def _link_layer(points: np.ndarray) -> list[np.ndarray]:
    """Links to near points that lie in different directions, and links back."""
    n, most = len(points), min(CANDIDATES, len(points) - 1)
    if most < 1:
        return [np.zeros(0, int)] * n
    sources, targets, nearness = [], [], []
    for at in range(0, n, 256):
        part = points[at:at + 256]
        near = part @ points.T
        near[np.arange(len(part)), np.arange(at, at + len(part))] = -np.inf
        top = np.argpartition(-near, most - 1, axis=1)[:, :most]
        value = np.take_along_axis(near, top, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        top, value = np.take_along_axis(top, order, 1), np.take_along_axis(value, order, 1)
        between = np.einsum("qcd,qed->qce", points[top], points[top], optimize=True)
        kept = np.zeros(top.shape, bool)
        for c in range(most):
            hidden = (kept[:, :c] & (between[:, c, :c] > value[:, c, None])).any(axis=1)
            kept[:, c] = ~hidden
        # Directions first, then the nearest of the rest until the links are used up.
        chosen = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        sources.append(np.repeat(np.arange(at, at + len(part)), chosen.shape[1]))
        targets.append(np.take_along_axis(top, chosen, 1).ravel())
        nearness.append(np.take_along_axis(value, chosen, 1).ravel())
    a, b, s = map(np.concatenate, (sources, targets, nearness))
    pair = np.unique(np.concatenate([a * n + b, b * n + a]), return_index=True)
    a, b, s = pair[0] // n, pair[0] % n, np.concatenate([s, s])[pair[1]]
    order = np.lexsort((-s, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    a, b = a[rank < 2 * LINKS], b[rank < 2 * LINKS]
    return np.split(b, np.searchsorted(a, np.arange(1, n)))


def graph_layers(links: list[list[list[int]]]) -> tuple[list[np.ndarray], int]:
    """Each layer's neighbour positions as one flat array, filled up with -1, and
    the vector where a search starts."""
    depth = np.array([len(x) for x in links])
    layers = []
    for layer in range(depth.max()):
        flat = np.full((len(links), 2 * LINKS), -1, np.int32)
        for node in np.flatnonzero(depth > layer):
            near = links[node][layer]
            flat[node, :len(near)] = near
        layers.append(flat)
    return layers, int(np.argmax(depth))


def search_graph(data: np.ndarray, layers: list[np.ndarray], entry: int, queries: np.ndarray, k: int) -> np.ndarray:
    """Positions of about the k best vectors for each query; -1 where fewer exist."""
    out = np.full((len(queries), k), -1, np.int64)
    for at in range(0, len(queries), TOGETHER):
        part = queries[at:at + TOGETHER]
        start = np.full((len(part), 1), entry)
        for flat in layers[:0:-1]:
            start = _walk(data, flat, part, start, 8, 1)[:, :1]
        best = _walk(data, layers[0], part, start, max(SEARCH_WIDTH, k), EXPAND)[:, :k]
        out[at:at + len(part), :best.shape[1]] = best
    return out


def _walk(data: np.ndarray, flat: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int, expand: int) -> np.ndarray:
    """Best-first search of one layer for all queries in step; best first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(data) + 1), bool)
    seen[:, -1] = True
    seen[rows, start] = True
    held, value = start.astype(np.int64), np.einsum("qkd,qd->qk", data[start], queries)
    done = np.zeros(held.shape, bool)
    while True:
        waiting = np.where(done, -np.inf, value)
        count = min(expand, waiting.shape[1])
        nexts = np.argpartition(-waiting, count - 1, axis=1)[:, :count]
        usable = np.take_along_axis(waiting, nexts, 1) > -np.inf
        if not usable.any():
            break
        np.put_along_axis(done, nexts, True, 1)
        near = np.where(usable[:, :, None], flat[np.take_along_axis(held, nexts, 1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        fresh = np.where(near >= 0, np.einsum("qkd,qd->qk", data[near], queries), -np.inf)
        seen[rows, near] = True
        held, value = np.concatenate([held, near], 1), np.concatenate([value, fresh], 1)
        done = np.concatenate([done, near < 0], 1)
        if held.shape[1] > width:
            top = np.argpartition(-value, width - 1, axis=1)[:, :width]
            held, value, done = (np.take_along_axis(x, top, 1) for x in (held, value, done))
    order = np.argsort(-value, axis=1, kind="stable")
    return np.take_along_axis(np.where(value > -np.inf, held, -1), order, 1)
