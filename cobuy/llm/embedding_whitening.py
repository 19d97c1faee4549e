"""Whitening of embeddings on their leading principal components.

Entries are first rounded down to a grid, so that sums over any number of
vectors are exact.  The components come from Jacobi-Davidson iterations.  The
covariance matrix is never formed: Spark multiplies it with a few vectors at a
time, in one pass over the stored list of distinct vectors.  Only blocks of
``dimensions x CORRECTED`` numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.tables import written

# Columns of the first search space, eigenpairs corrected at once, and the size
# at which the search space shrinks to its best directions.  A pass over the
# data costs much the same for one column as for all of them.
STARTED, CORRECTED, LARGEST_SPACE = 32, 16, 128
# Steps of the inner solver for each correction.
INNER_STEPS = 2
# Residual, against the largest eigenvalue, that double precision allows.
TOLERANCE = 1e-13
# Share of the variance below which a component is rounding noise.
LEAST_SHARE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What a fit found: ``directions`` has a column for each component."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vector: str, steps: int) -> Column:
    """Each entry as the whole number of grid steps below it; null for an unusable vector."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _vectors(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _halves_summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per dimension, of the upper and the lower 32 bits, which cannot overflow."""
    high = low = 0
    for batch in batches:
        x = _vectors(batch)
        high, low = high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
    if np.ndim(high):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(high))), pa.array(high), pa.array(low)], ["dim", "high", "low"])


def exact_sums(vectors: DataFrame) -> list[int]:
    parts = vectors.mapInArrow(_halves_summed, "dim bigint, high bigint, low bigint")
    totals = parts.groupBy("dim").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    return [(int(r.high) << 32) + int(r.low) for r in sorted(totals.collect())]


def covariance_product(vectors: DataFrame, n: int, sums: list[int]) -> Product:
    """Multiplies the covariance of ``vectors`` with the columns of a matrix.

    Each task centres its vectors before it multiplies; Spark adds up the
    tasks' results.
    """
    mean = np.array([s / n for s in sums])

    def multiply(columns: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(columns.shape)
            for batch in batches:
                centred = _vectors(batch) - mean
                total += centred.T @ (centred @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

        parts = vectors.mapInArrow(partial, "place bigint, part double")
        found = parts.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
        result = np.zeros(columns.size)
        result[found["place"].to_numpy()] = found["total"].to_numpy()
        return result.reshape(columns.shape) / n

    return multiply


def total_variance(vectors: DataFrame, n: int, sums: list[int]) -> float:
    mean = np.array([s / n for s in sums])

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(np.square(_vectors(batch) - mean).sum()) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    return vectors.mapInArrow(squares, "part double").agg(F.sum("part")).first()[0] / n


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solves a symmetric system for every column of ``right``, side by side, in a few steps."""
    norm = np.linalg.norm(right, axis=0)
    unit, last_unit = right / np.where(norm > 0, norm, 1), np.zeros_like(right)
    way, last_way, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, last_cos, sin, last_sin = np.ones_like(norm), np.ones_like(norm), 0 * norm, 0 * norm
    left, link = norm.copy(), 0 * norm
    for _ in range(steps):
        new = product(unit)
        diagonal = (unit * new).sum(0)
        new = new - diagonal * unit - link * last_unit
        next_link = np.linalg.norm(new, axis=0)
        straight = cos * diagonal - last_cos * sin * link
        size = np.hypot(straight, next_link)
        size = np.where(size > 0, size, np.inf)
        turned = (unit - last_sin * link * last_way - (sin * diagonal + last_cos * cos * link) * way) / size
        last_cos, last_sin, cos, sin = cos, sin, straight / size, next_link / size
        solution += cos * left * turned
        left = -sin * left
        way, last_way = turned, way
        unit, last_unit = new / np.where(next_link > 0, next_link, 1), unit
        link = next_link
    return solution


def new_directions(found: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to ``space``."""
    norm = np.linalg.norm(found, axis=0)
    added = found[:, norm > 0] / norm[norm > 0]
    for _ in range(2):
        added = added - space @ (space.T @ added)
        basis, size, _ = np.linalg.svd(added, full_matrices=False)
        added = basis[:, size > 1e-10]
    return added[:, : len(space) - space.shape[1]]


def leading_eigenpairs(product: Product, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors, by Jacobi-Davidson.

    ``product`` multiplies a symmetric matrix without negative eigenvalues
    with the columns it is given.  Each round takes the best eigenpairs within
    the search space, locks those whose residual has reached TOLERANCE, and
    adds a correction for each of the others.  It ends when the first
    ``count`` are locked.
    """
    count = min(count, dimensions)
    start = np.random.default_rng(0).standard_normal((dimensions, min(max(STARTED, 2 * count), dimensions)))
    space = np.linalg.qr(start)[0]
    image = product(space)
    while True:
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if space.shape[1] + CORRECTED > max(LARGEST_SPACE, 4 * count):
            values, turn = values[: max(STARTED, 2 * count)], turn[:, : max(STARTED, 2 * count)]
        space, image = space @ turn, image @ turn
        width = max(CORRECTED, count)
        best = space[:, :width]
        residual = image[:, :width] - best * values[:width]
        is_open = np.linalg.norm(residual, axis=0) > TOLERANCE * values[0]
        if not is_open[:count].any() or space.shape[1] == dimensions:
            return values[:count], best[:, :count]

        def outside(columns: np.ndarray, best: np.ndarray = best) -> np.ndarray:
            return columns - best @ (best.T @ columns)

        shift = values[:width][is_open]

        def corrected(columns: np.ndarray, outside: Product = outside, shift: np.ndarray = shift) -> np.ndarray:
            columns = outside(columns)
            return outside(product(columns) - columns * shift)

        right = outside(-residual[:, is_open])
        added = new_directions(np.hstack([minres(corrected, right, INNER_STEPS), right]), space)
        space, image = np.hstack([space, added]), np.hstack([image, product(added)])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Components of the distinct vectors ``x``; None without any vector.

    All vectors must have the same length.  Components without variance are
    left out, so there may be fewer than asked for.
    """
    vectors = written(vectors.select("x").distinct(), "distinct_vectors")
    n = vectors.count()
    sums = exact_sums(vectors)
    if not sums:
        return None
    spread = total_variance(vectors, n, sums)
    if spread == 0:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    product = covariance_product(vectors, n, sums)
    variances, directions = leading_eigenpairs(product, len(sums), components)
    real = variances > LEAST_SHARE * spread
    variances, directions = variances[real], directions[:, real]
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max())
    return Whitening(n, sums, directions, variances, spread, error)


def _whitened(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    mean = np.array([s / model.n for s in model.sums])
    scaled = model.directions / np.sqrt(model.variances)
    # Whole numbers wrap around at 64 bits, which leaves every result that fits exact.
    wrapped_sums = np.array([s & 0xFFFFFFFFFFFFFFFF for s in model.sums], np.uint64).view(np.int64)
    wrapped_n = np.array([model.n], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch)
            centred = x - mean
            deviation = np.square(wrapped_n * x - wrapped_sums).sum(1)
            too_large = np.square(centred * model.n).sum(1) >= 2.0**63
            values = centred @ scaled
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(deviation, mask=too_large),
                    pa.ListArray.from_arrays(offsets, pa.array(values.ravel())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return run


def whiten(rows: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Every usable row of ``rows`` projected on the leading components.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns a row for each vector and component: ``component`` from 1,
    ``n`` distinct vectors, ``deviation`` (squared distance from the mean,
    times n squared, in grid steps; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null, or hold a null or non-finite entry, are dropped, and
    so are vectors of another length than most have (of two equally common
    lengths the larger stays).  Repeated vectors count once in the fit; each
    row is returned.  Without any variance there are no components and no rows.
    """
    usable = rows.select("vec_id", on_grid("embedding", steps).alias("x")).where("x IS NOT NULL")
    lengths = usable.groupBy(F.size("x").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("x") == (common.length if common else 0))
    model = fit_whitening(usable, components)
    schema = "vec_id bigint, deviation bigint, whitened array<double>"
    if model is None or not len(model.variances):
        found, shares, n, error = rows.sparkSession.createDataFrame([], schema), [0.0], 0, 0.0
    else:
        found = usable.mapInArrow(_whitened(model), schema)
        shares, n, error = (model.variances / model.total_variance).tolist(), model.n, model.identity_error
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(s) for s in shares]), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
