"""Hard negatives for contrastive training: wrong answers that score close to the right ones.

An anchor's positives are the rows of its own label that score highest with it.
Each positive asks for rows of other labels whose score lies within a window
below its own.  The windows of one anchor overlap, so they are not searched one
by one:

* The windows' upper limits cut the range of scores into disjoint slots.
* Every tile of the comparison keeps the best few rows of each slot, and so does
  the merge of the tiles; no more than that is ever shuffled.
* The best rows below a limit are the best of all slots from that limit down, so
  one descending merge answers every window of the anchor.

Anchors meet all rows in tiles of bounded size, each one a matrix product.
Scores are inner products of vectors rounded down to whole steps, and exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.session import checkpointed

#: Whole steps per unit of a vector's components.
STEPS = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score as a percentage of the positive's: least and most.
LEAST, MOST = 50, 95
#: Anchors and rows of a tile, and anchors whose scores are held at once.
TILE_ANCHORS, TILE_ROWS, HELD_ANCHORS = 8192, 4096, 256
LOWEST = np.iinfo(np.int64).min


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the whole-step ``vector`` of the rows that can take part.

    Left out are rows without an id, label or vector and those with a null, NaN
    or infinite component.  Of rows with the same id, the one that sorts first counts.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    stepped = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", stepped.alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.int64).reshape(len(column), -1 if len(column[0]) else 0)


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each row, exact whenever it fits a long."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if most < 2**53:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row above ``LOWEST``; ties go to the earlier column."""
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= limit[:, None]) & (scores > LOWEST))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _tile(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each slot of each anchor.

    An anchor without ``limits`` looks for its own label, with one slot; else for
    other labels, and slot ``i`` reaches from limit ``i`` down to the next one.
    """
    found = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
    if len(anchors) and len(rows):
        rows = rows.sort_by("vec_id")
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
        for start in range(0, len(anchors), HELD_ANCHORS):
            part = anchors.slice(start, HELD_ANCHORS)
            own, scores = part["anchor_id"].to_numpy(), _products(_matrix(part["vector"]), vectors)
            same = part["label"].to_numpy()[:, None] == labels
            if "limits" in part.column_names:
                limits = part["limits"].to_pylist()
                edges = np.full((len(part), max(map(len, limits)) + 1), LOWEST)
                for at, few in enumerate(limits):
                    edges[at, : len(few)] = few
                slots = [
                    ~same & (scores <= edges[:, i, None]) & (scores > edges[:, i + 1, None]) for i in range(edges.shape[1] - 1)
                ]
            else:
                slots = [same & (own[:, None] != ids)]
            for slot, inside in enumerate(slots):
                at, row = _best(np.where(inside, scores, LOWEST), k)
                for name, values in zip(found, (own[at], np.full(len(at), slot), ids[row], scores[at, row])):
                    found[name].append(values)
    return pa.table({name: np.concatenate(parts or [np.zeros(0, np.int64)]).astype(np.int64) for name, parts in found.items()})


def _searched(anchors: DataFrame, rows: DataFrame, k: int, blocks: int, chunks: int) -> DataFrame:
    """``anchor_id``, ``slot``, ``vec_id`` and ``score`` of the ``k`` best rows for every slot of every anchor."""

    def dealt(table: DataFrame, key: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.select(
            "*",
            F.size("vector").alias("width"),
            F.expr(f"pmod(xxhash64({key}), {parts})").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    tile = ["width", "block", "chunk"]
    left = dealt(anchors, "anchor_id", "block", blocks, "chunk", chunks).groupBy(tile)
    right = dealt(rows, "vec_id", "chunk", chunks, "block", blocks).groupBy(tile)
    tops = left.cogroup(right).applyInArrow(
        lambda a, r: _tile(a, r, k), "anchor_id long, slot long, vec_id long, score long"
    )
    return _first(tops, ["anchor_id", "slot"], k).drop("rank")


def _first(scored: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST,
    most: int = MOST,
) -> DataFrame:
    """The hardest ``negatives`` for each of the ``positives`` of every row where ``is_anchor`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are not
    read.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A negative has another label than
    the anchor and a score of ``least`` to ``most`` percent of the positive's.
    Higher scores come first, ties by smaller ``vec_id``.  A positive without any
    such row has no row in the result, nor has an anchor alone with its label.
    Only vectors of equal length are compared.  An empty table gives no rows.
    """
    rows = checkpointed(usable(vectors))
    # With columns of their own, anchors can meet the rows that they come from.
    anchors = rows.where(is_anchor).toDF("anchor_id", "label", "vector")
    blocks, chunks = -(-anchors.count() // TILE_ANCHORS) or 1, -(-rows.count() // TILE_ROWS) or 1
    chosen = _searched(anchors, rows, positives, blocks, chunks)
    windows = checkpointed(
        chosen.select(
            "anchor_id",
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.expr(f"(score * {most} - pmod(score * {most}, 100)) div 100").alias("limit"),
        )
    )
    limits = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list("limit"), asc=False).alias("limits"))
    slotted = _searched(anchors.join(limits, "anchor_id").toDF("anchor_id", "label", "vector", "limits"), rows, negatives, blocks, chunks)
    below = windows.join(slotted, "anchor_id").where(
        (F.col("score") <= F.col("limit")) & (least * F.col("positive_score") <= 100 * F.col("score"))
    )
    return _first(below, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
