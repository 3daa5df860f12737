"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf it descends to. A query walks the tree best bin first: a priority queue
always opens the node whose centre is nearest. How many leaves a query visits
is calibrated: a few queries are answered exactly over all vectors, and visits
widen until the leaves reached hold the wanted share of the true neighbours.
A query whose leaves hold too few vectors for a full answer goes on to further ones.

One more coordinate, which makes all vectors equally long, turns the largest
inner product into the smallest distance.

A vector that occurs very often would fill one leaf. Only the smallest ids of
equal vectors can be among a query's nearest, so the others are left out before
the search, and equal queries are answered once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsnap.runtime import checkpoint_frame

SAMPLE_VECTORS = 20_000
BRANCHES = 12
LEAF_SAMPLE = 200  # a node with fewer sampled vectors is a leaf
BLOCK_VECTORS = 4096
CALIBRATION_QUERIES = 100
FOUND = "query long, vec_id long, score double"


@dataclass
class Tree:
    """Children of each node with their centres; a node without children is a leaf."""

    longest: float
    children: list[list[int]] = field(default_factory=list)
    centres: list[np.ndarray] = field(default_factory=list)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each stored vector descends to."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        points, at = np.column_stack([vectors, rest]), np.zeros(len(vectors), np.int64)
        open_nodes = [(0, np.arange(len(points)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                nearest = _distances(points[rows], self.centres[node]).argmin(axis=1)
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return at

    def leaves_near(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first walk."""
        point, queue = np.append(query, 0.0)[None], [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for pair in zip(_distances(point, self.centres[node])[0].tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, pair)
            else:
                yield node

    def leaves_to_visit(self, query: np.ndarray, visits: int, sizes: dict[int, int], least: int) -> Iterator[int]:
        """The nearest ``visits`` leaves, and more until they hold ``least`` vectors; ``sizes`` tells how many each has."""
        held = 0
        for i, leaf in enumerate(self.leaves_near(query)):
            if i >= visits and held >= least:
                return
            held += sizes.get(leaf, 0)
            yield leaf


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own squared length."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def fit_tree(sample: np.ndarray, longest: float) -> Tree:
    """Split the sample by k-means, then every part, until parts are small or equal."""
    rest = np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))
    random, tree = np.random.default_rng(0), Tree(longest)
    waiting = [np.column_stack([sample, rest])]
    for points in waiting:  # grows while it is read; its positions number the nodes
        tree.children.append([])
        tree.centres.append(np.zeros((0, points.shape[1])))
        if len(points) <= LEAF_SAMPLE or (points == points[0]).all():
            continue
        centres = points[random.choice(len(points), BRANCHES, replace=False)]
        for _ in range(10):
            nearest = _distances(points, centres).argmin(axis=1)
            filled = np.unique(nearest)
            centres = np.stack([points[nearest == i].mean(axis=0) for i in filled])
        nearest = _distances(points, centres).argmin(axis=1)
        filled = np.unique(nearest)
        if len(filled) > 1:
            tree.children[-1] = list(range(len(waiting), len(waiting) + len(filled)))
            tree.centres[-1] = centres[filled]
            waiting += [points[nearest == i] for i in filled]
    return tree


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of some vectors for each query; ties go to the smaller id."""
    rough, out = queries @ vectors.T, []
    k = min(k, len(ids))
    for query_id, query, scores in zip(query_ids, queries, rough, strict=True):
        # Summing row by row gives equal vectors equal scores, which a matrix product does not promise.
        slack = 1e-12 * (1 + np.abs(scores).max())
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - slack)
        exact = (vectors[near] * query).sum(axis=1)
        order = np.lexsort([ids[near], -exact])[:k]
        out.append((np.full(len(order), query_id), ids[near][order], exact[order]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query", "vec_id", "score"])


def _usable(vector: Column) -> Column:
    """No null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _ranked(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _leaf_sizes(rows: DataFrame) -> dict[int, int]:
    return {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}


def _blocks(rows: DataFrame, sizes: dict[int, int], name: str) -> DataFrame:
    """Vectors of a leaf in lists of about ``BLOCK_VECTORS``."""
    parts = F.create_map(*(F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // BLOCK_VECTORS))))
    part = F.pmod(F.xxhash64("id"), parts[F.col("leaf")])
    lists = F.collect_list(F.struct("id", "vector")).alias(name)
    return rows.groupBy("leaf", part.alias("part")).agg(lists).drop("part")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k largest inner products found.

    ``is_query`` marks the rows that are queries; every other row is a
    candidate for each. Rows take no part if their id is null or their vector
    is null, zero, or has null or non-finite components. Repeated rows count
    once. All vectors must have equally many components. ``recall`` is the
    share of true neighbours that calibration asks for.
    """
    vector = F.col(vector_column)
    rows = vectors.where(_usable(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    rows = checkpoint_frame(rows)
    same = Window.partitionBy("vector").orderBy("id")
    # A query may find itself among k + 1.
    stored = rows.select("id", "vector").distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    asked = rows.where("is_query").select("id", "vector").distinct()
    probes = asked.groupBy("vector").agg(F.min("id").alias("id"))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(length)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    tree = fit_tree(_matrix(sample["vector"].combine_chunks()), longest)

    @F.arrow_udf("int")
    def leaf(lists: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_matrix(lists)), pa.int32())

    filed = checkpoint_frame(stored.select("id", "vector", leaf("vector").alias("leaf")))
    visits = _calibrated_visits(filed, probes, tree, k + 1, recall)
    stored_sizes = _leaf_sizes(filed)

    @F.arrow_udf("array<int>")
    def leaves(lists: pa.Array) -> pa.Array:
        return pa.array([list(tree.leaves_to_visit(q, visits, stored_sizes, k + 1)) for q in _matrix(lists)], pa.list_(pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (query_ids, queries), (ids, members) = (batch.column(c)[i].values.flatten() for c in ("asked", "stored"))
                yield _best(query_ids.to_numpy(), _matrix(queries), ids.to_numpy(), _matrix(members), k + 1)

    routed = probes.select("id", "vector", F.explode(leaves("vector")).alias("leaf"))
    pairs = _blocks(routed, _leaf_sizes(routed), "asked").join(_blocks(filed, stored_sizes, "stored"), "leaf")
    found = _ranked(pairs.select("asked", "stored").mapInArrow(search, FOUND), "query", k + 1).drop("rank")

    # Equal queries have the same neighbours, each without itself.
    owners = asked.join(probes.withColumnRenamed("id", "query"), "vector").select("query", F.col("id").alias("query_id"))
    answers = _ranked(owners.join(found, "query").where("vec_id != query_id"), "query_id", k)
    return answers.select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(filed: DataFrame, probes: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves to visit so that a few queries, answered exactly, reach the wanted recall."""
    tested = probes.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
    if not len(tested):
        return 1
    ids, queries = tested["id"].to_numpy(), _matrix(tested["vector"].combine_chunks())

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _best(ids, queries, batch.column("id").to_numpy(), _matrix(batch.column("vector")), k)

    truth = _ranked(filed.select("id", "vector").mapInArrow(exact, FOUND), "query", k)
    where = truth.join(filed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").select("query", "leaf").collect()
    place = {query: {leaf: i for i, leaf in enumerate(tree.leaves_near(q))} for query, q in zip(ids.tolist(), queries, strict=True)}
    needed = np.sort([place[r.query][r.leaf] for r in where])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1
