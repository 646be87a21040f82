"""Whitened embeddings: the leading principal components, each scaled to unit variance.

The components are eigenvectors of the covariance matrix, which is never formed.
A block Jacobi-Davidson search only needs products of the matrix with a few
vectors, and Spark computes those over all rows, centred first:

* Rayleigh-Ritz on a small subspace gives the current estimates.
* For each estimate that isn't exact yet, MINRES solves the projected correction
  equation; all of them share each pass over the data.
* Corrections widen the subspace, and finished components are locked.

It ends when every residual has reached double precision.  The driver holds only
the subspace, a few vectors as long as one embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.session import checkpointed

#: Whole steps per unit of a vector's components.
STEPS = 256
COMPONENTS = 4
#: Residual, relative to the largest eigenvalue, at which a component is exact to double precision.
EXACT = 32 * np.finfo(float).eps
#: MINRES steps for each correction, and the drop of the residual at which it stops sooner.
INNER_STEPS, INNER_DROP = 5, 0.1
#: Search steps; each multiplies the number of right digits, so a few are enough.
OUTER_STEPS = 60
#: Subspace vectors for each wanted component before it is condensed.
SUBSPACE = 10
#: Numbers of a stored block of rows, and of a partition; every pass over the data starts a task for each partition.
BLOCK_NUMBERS, PARTITION_NUMBERS = 1 << 18, 1 << 21

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The parts of the columns of ``new`` that are independent of ``others`` and each other."""
    kept = np.zeros((len(new), 0))
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            for basis in (*others, kept):
                column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            kept = np.column_stack([kept, column / left])
    return kept


def _corrections(product: Product, basis: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES for ``P (A - value) P t = -residual`` of every column, with ``P`` projecting out ``basis``."""
    tiny = np.finfo(float).tiny

    def project(x: np.ndarray) -> np.ndarray:
        return x - basis @ (basis.T @ x)

    old = project(-residuals)
    norm = np.linalg.norm(old, axis=0)
    first = left = norm
    previous, solution, step, step_before = (np.zeros_like(old) for _ in range(4))
    cosine, sine, bar, carried = -np.ones_like(norm), *(np.zeros_like(norm) for _ in range(3))
    for _ in range(INNER_STEPS):
        direction = old / np.maximum(norm, tiny)
        image = project(product(direction) - values * direction) - norm * previous
        along = (direction * image).sum(axis=0)
        old, previous = image - along * direction, direction
        norm = np.linalg.norm(old, axis=0)
        above, here = cosine * bar + sine * along, sine * bar - cosine * along
        pivot = np.maximum(np.hypot(here, norm), tiny)
        step_before, step = step, (direction - carried * step_before - above * step) / pivot
        carried, bar = sine * norm, -cosine * norm
        cosine, sine = here / pivot, norm / pivot
        solution, left = solution + cosine * left * step, sine * left
        if (np.abs(left) <= INNER_DROP * first).all():
            break
    return project(solution)


def leading_components(product: Product, width: int, count: int = COMPONENTS, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric matrix without negative eigenvalues by the
    columns it is given.
    """
    count = min(count, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(seed).normal(size=(width, min(width, 2 * count))))
    images = product(space)
    for _ in range(OUTER_STEPS):
        wanted = count - len(values)
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        if space.shape[1] > SUBSPACE * count:
            keep = 2 * count
            space, images, ritz, turn = space @ turn[:, :keep], images @ turn[:, :keep], ritz[:keep], np.eye(keep)
        found = space @ turn[:, :wanted]
        residuals = images @ turn[:, :wanted] - found * ritz[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(values.max(initial=0.0), ritz[0], 0.0)
        exact = np.linalg.norm(residuals, axis=0) <= EXACT * largest
        done = wanted if exact.all() else int(np.argmin(exact))
        if done:
            locked, values = np.column_stack([locked, found[:, :done]]), np.append(values, ritz[:done])
            space, images = space @ turn[:, done:], images @ turn[:, done:]
            found, residuals, ritz = found[:, done:], residuals[:, done:], ritz[done:wanted]
        if len(values) == count:
            break
        open_ones = np.linalg.norm(residuals, axis=0) > EXACT * largest
        corrections = _corrections(
            product, np.column_stack([locked, found]), ritz[: found.shape[1]][open_ones], residuals[:, open_ones]
        )
        new = _orthonormal(corrections, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).normal(size=(width, 1)), locked, space)
        if new.shape[1]:
            space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])
    else:
        raise ArithmeticError("the components did not reach double precision")
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the whole-step ``vector`` of the rows without a null, NaN or infinite component."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    stepped = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", stepped.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = _matrix(batch["vector"]).astype(np.float64)
            most = max(1, BLOCK_NUMBERS // rows.shape[1])
            blocks = [rows[start : start + most].tobytes() for start in range(0, len(rows), most)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.binary())})


def _summed(packed: DataFrame, centre: np.ndarray, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``measure`` of the block's centred rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = measure(np.frombuffer(block.as_buffer()).reshape(-1, len(centre)) - centre).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = packed.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def _placed(vector: Column, rows: int, sums: list[int], axes: np.ndarray) -> Column:
    """A row's squared distance from the centre, times the number of rows squared, and its whitened values."""
    furthest, centre = max(map(abs, sums), default=0), np.array([s / rows for s in sums])

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = _matrix(batch) if len(batch) else np.zeros((0, len(sums)), np.int64)
            apart = float(np.abs(found.astype(float)).max(initial=0)) * rows + furthest
            exact = np.int64 if apart * apart * len(sums) < 2**63 else object
            squares = ((found.astype(exact) * rows - np.array(sums, exact)) ** 2).sum(axis=1)
            deviation = pa.array([int(s) if s < 2**63 else None for s in squares], pa.int64())
            white = (found - centre) @ axes
            offsets = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [deviation, pa.ListArray.from_arrays(offsets, white.ravel())], ["deviation", "whitened"]
            )

    return F.arrow_udf(place, "struct<deviation:bigint,whitened:array<double>>")(vector)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened ``components`` of every usable row of ``vec_id`` and ``embedding``.

    Vectors are rounded down to whole steps, and each different one counts once
    in all statistics.  Returns a row for each row and component: ``vec_id``;
    ``component`` from 1 by falling variance; ``n``, the number of different
    vectors; ``deviation``, the sum over dimensions of ``(n * x - sum) ** 2``,
    null if it doesn't fit a long; ``whitened``; ``explained``, the component's
    share of the whole variance; ``identity_error``, the largest entry by which
    the covariance of the whitened values differs from the identity.

    Left out are null and empty vectors, and those with a null, NaN or infinite
    component or another length than most.  Components without variance can't be
    scaled and are not returned, so equal vectors and empty tables give no rows.
    Repeated rows are all returned, and other columns are not read.
    """
    rows = usable(vectors)
    different = checkpointed(rows.select("vector").distinct())
    lengths = different.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = lengths or (1, 0)
    different = different.where(F.size("vector") == width)
    by_place = different.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
    sums = [int(row[1]) for row in by_place.agg(F.sum(F.col("x").cast("decimal(20,0)"))).orderBy("place").collect()]
    values, axes = np.zeros(0), np.zeros((width, 0))
    if n:
        parts = -(-n * width // PARTITION_NUMBERS)
        packed = checkpointed(different.coalesce(parts).mapInArrow(_packed, "block binary"))
        centre = np.array([s / n for s in sums])
        variance = _summed(packed, centre, lambda rows: np.array([(rows * rows).sum()]))[0] / n

        def product(block: np.ndarray) -> np.ndarray:
            return _summed(packed, centre, lambda rows: rows.T @ (rows @ block)).reshape(block.shape) / n

        values, axes = leading_components(product, width, components)
        spread = values > EXACT * variance
        values, axes = values[spread], axes[:, spread] / np.sqrt(values[spread])
    if not len(values):
        return rows.limit(0).selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error"
        )
    covariance = _summed(packed, centre, lambda rows: (rows @ axes).T @ (rows @ axes)) / n
    error = float(np.abs(covariance.reshape(len(values), -1) - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return (
        rows.where(F.size("vector") == width)
        .select("vec_id", _placed(F.col("vector"), n, sums, axes).alias("placed"))
        .select("vec_id", "placed.deviation", F.posexplode("placed.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
