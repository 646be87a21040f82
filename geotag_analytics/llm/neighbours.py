"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again by hyperplanes between random pairs
of sample vectors.  Every vector is filed under one leaf of each tree.  A query
walks all trees through one priority queue that always opens the most promising
branch of any tree.  Queries are sent to the leaves they open, and each leaf
answers all of its queries at once with the rows nearest by exact distance.

Equal vectors are filed and searched once, so a vector repeated on a large part
of all rows costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.session import checkpointed

NEAREST = 10
TREES = 8
LEAF_ROWS = 400
#: Rows the trees are grown on.  A leaf of a larger table is parted, so that no task holds much more than a leaf's rows.
SAMPLE_ROWS = 60_000
LEAVES_OPENED = 180
#: Most numbers held at once while distances are measured.
BLOCK_NUMBERS = 1 << 21
#: Vectors that a hyperplane's direction is drawn from, and how often its ends move.
DIRECTION_ROWS, DIRECTION_STEPS = 256, 4


@dataclass
class Forest:
    """Inner nodes as hyperplanes; a child below zero is the leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]


def _direction(sample: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Unit normal between two random vectors, each first drawn to the middle of those nearer to it."""
    some = sample[rng.choice(rows, min(len(rows), DIRECTION_ROWS), replace=False)]
    one, other = some[0], some[1]
    for _ in range(DIRECTION_STEPS):
        nearer = some @ (one - other) > (one @ one - other @ other) / 2
        if nearer.all() or not nearer.any():
            break
        one, other = some[nearer].mean(axis=0), some[~nearer].mean(axis=0)
    return (one - other) / max(np.linalg.norm(one - other), 1e-12)


def grow_forest(sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5) -> Forest:
    """Fit the trees on ``sample``, one vector a row."""
    rng = np.random.default_rng(seed)
    normals, offsets, children = [], [], []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            normal = _direction(sample, rows, rng)
            along = sample[rows] @ normal
            middle = np.median(along)
            if along.min() < middle:
                node = len(normals)
                normals.append(normal)
                offsets.append(middle)
                children.append([0, 0])
                children[node] = [grow(rows[along < middle]), grow(rows[along >= middle])]
                return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Forest(
        np.array(normals).reshape(len(normals), width), np.array(offsets), np.array(children, int).reshape(-1, 2), roots
    )


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree: one row a vector, one column a tree."""
    found = np.empty((len(vectors), len(forest.roots)), np.int64)
    for tree, root in enumerate(forest.roots):
        node = np.full(len(vectors), root)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], forest.normals[at]) >= forest.offsets[at]
            node[inner] = forest.children[at, side.astype(int)]
        found[:, tree] = -1 - node
    return found


def leaves_near(forest: Forest, query: np.ndarray, opened: int = LEAVES_OPENED) -> list[int]:
    """The ``opened`` most promising leaves of all trees.

    A branch is worth the smallest distance by which the query lies on its side
    of any hyperplane above it, negative on the far side.
    """
    sides = forest.normals @ query - forest.offsets
    queue = [(-np.inf, root) for root in forest.roots]
    found = []
    while queue and len(found) < opened:
        worth, node = heapq.heappop(queue)
        if node < 0:
            found.append(-1 - node)
        else:
            low, high = forest.children[node]
            heapq.heappush(queue, (max(worth, sides[node]), int(low)))
            heapq.heappush(queue, (max(worth, -sides[node]), int(high)))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _lists(rows: list) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int64()))


def _filed(forest: Forest, vector: Column) -> Column:
    def file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _lists(leaves_of(forest, _matrix(batch)).tolist() if len(batch) else [])

    return F.arrow_udf(file, "array<bigint>")(vector)


def _searched(forest: Forest, vector: Column, opened: int) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _lists([leaves_near(forest, v, opened) for v in _matrix(batch)] if len(batch) else [])

    return F.arrow_udf(search, "array<bigint>")(vector)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part.

    Left out are null, empty and zero vectors and those with a null, NaN or infinite part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )


def nearest_rows(wanted: np.ndarray, vectors: np.ndarray, keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``vectors`` and Euclidean distances of the ``count`` nearest rows for each of ``wanted``, ties to smaller keys."""
    order = np.argsort(keys, kind="stable")
    vectors = vectors[order]
    places, scores = [], []
    step = max(BLOCK_NUMBERS // max(vectors.size, 1), 1)
    for start in range(0, len(wanted), step):
        apart = wanted[start : start + step, None, :] - vectors
        score = np.sqrt((apart * apart).sum(axis=2))
        first = np.argsort(score, axis=1, kind="stable")[:, :count]
        places.append(order[first])
        scores.append(np.take_along_axis(score, first, axis=1))
    return np.concatenate(places), np.concatenate(scores)


def _answers(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nearest ``count`` rows of one leaf for each query that opened it."""

    def answer(asked: pa.Table, filed: pa.Table) -> pa.Table:
        queries, keys = asked["query_key"].to_numpy(), filed["key"].to_numpy()
        if not len(queries) or not len(keys):
            return pa.table({"query_key": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        wanted, vectors = (_matrix(t["vector"].combine_chunks()) for t in (asked, filed))
        places, scores = nearest_rows(wanted, vectors, keys, count)
        return pa.table({"query_key": np.repeat(queries, places.shape[1]), "key": keys[places.ravel()], "score": scores.ravel()})

    return answer


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, opened: int = LEAVES_OPENED) -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``vectors`` where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller ``vec_id``.  Repeated rows count once.
    Vectors of different lengths are searched apart.
    """
    rows = usable(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    # A query sees at most k rows besides itself, so k + 1 of the equal ones are enough.
    distinct = checkpointed(
        rows.distinct()
        .withColumn("nth", F.row_number().over(same))
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("key"), F.array_sort(F.collect_list("vec_id")).alias("members"))
    )
    asked = rows.where(is_query).distinct().join(distinct.select("vector", "key"), "vector")
    asked = checkpointed(asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query_key"), "vector"))
    lengths = [row[0] for row in distinct.select(F.size("vector")).distinct().collect()]
    ranked = None
    for length in sorted(lengths) or [0]:
        alike = F.size("vector") == length
        part = _nearest_keys(distinct.where(alike), asked.where(alike), k, opened)
        ranked = part if ranked is None else ranked.unionByName(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.select("query_id", "query_key")
        .join(ranked, "query_key")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _nearest_keys(distinct: DataFrame, asked: DataFrame, k: int, opened: int) -> DataFrame:
    """For each distinct query vector its ``k + 1`` nearest rows, itself among them."""
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    forest = grow_forest(_matrix(sample.combine_chunks()) if len(sample) else np.zeros((0, 0)))
    wanted = asked.select("query_key", "vector").dropDuplicates(["query_key"])
    # Leaves have the same share of all rows as of the sample; rows and queries beyond its size go to further parts.
    row_parts, query_parts = (-(-table.count() // SAMPLE_ROWS) or 1 for table in (distinct, wanted))
    opened_leaves = F.explode(_searched(forest, F.col("vector"), opened)).alias("leaf")
    every_row_part, every_query_part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (row_parts, query_parts))
    places = (
        wanted.select("query_key", "vector", opened_leaves)
        .withColumn("query_part", F.pmod(F.xxhash64("query_key"), F.lit(query_parts)).cast("int"))
        .withColumn("row_part", every_row_part)
    )
    filed = (
        distinct.select("key", "vector", F.explode(_filed(forest, F.col("vector"))).alias("leaf"))
        .withColumn("row_part", F.pmod(F.xxhash64("key"), F.lit(row_parts)).cast("int"))
        .withColumn("query_part", every_query_part)
    )
    place = ["leaf", "row_part", "query_part"]
    found = places.groupBy(place).cogroup(filed.groupBy(place)).applyInArrow(
        _answers(k + 1), "query_key long, key long, score double"
    )
    # A row met in several trees has the same distance and key each time, so it takes one rank.
    closest = Window.partitionBy("query_key").orderBy("score", "key")
    return (
        found.withColumn("place", F.dense_rank().over(closest))
        .where(F.col("place") <= k + 1)
        .select("query_key", "key", "score")
        .distinct()
        .join(distinct.select("key", "members"), "key")
        .select("query_key", "score", F.explode("members").alias("vec_id"))
    )


def nearest_to_hundredths(vectors: DataFrame) -> DataFrame:
    """Neighbours of every row whose ``vec_id`` is divisible by 100, among all rows."""
    return nearest(vectors, F.col("vec_id") % 100 == 0)
