"""Whitening of embeddings by their leading principal components.

The components come from Chebyshev-filtered subspace iteration.  Every step
multiplies a block of directions by the covariance matrix in one pass over the
vectors, centred before they are multiplied, so the matrix itself is never
formed.  A recurrence of such passes is a polynomial that damps the part of the
spectrum that is not wanted; QR and a Rayleigh-Ritz step then turn the block
into components.  This repeats until the residuals certify them.

Only the block and its products, of one column per direction, reach the driver;
sums of many tasks are added up in tasks first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes of one polynomial at most, and how much it may raise one component above what is damped.
DEGREE, GROWTH = 12, 1e8
#: Passes that look for the least eigenvalue.
LANCZOS_STEPS = 10
#: Largest residual of a certified component, as a share of the greatest eigenvalue.
TOLERANCE = 1e-13
#: Polynomials after which the iteration gives up.
MAX_ROUNDS = 60
#: Partial sums that one task adds up.
FAN_IN = 64
#: Components of less variance than this share of the greatest cannot be whitened.
LEAST_SHARE = 1e-12

OUTPUT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def finite_vectors(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector is there and holds only finite
    numbers."""
    odd = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return rows.where(F.col("vector").isNotNull() & ~odd)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.column(0):
            part = np.frombuffer(row.as_buffer(), np.float64)
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def _sum(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of an array computed from some of them at a
    time."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_rows(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    found = vectors.select("vector").mapInArrow(parts, "part binary")
    n_parts = vectors.rdd.getNumPartitions()
    while n_parts > FAN_IN:
        n_parts = -(-n_parts // FAN_IN)
        found = found.repartition(n_parts).mapInArrow(_added, "part binary")
    return sum(np.frombuffer(row.part, np.float64) for row in found.toLocalIterator())


def least_value(multiply: Callable[[np.ndarray], np.ndarray], size: int, seed: int = 0) -> float:
    """About the least eigenvalue, rather below than above it, from a few
    Lanczos steps."""
    steps = [np.linalg.qr(np.random.default_rng(seed).standard_normal((size, 1)))[0]]
    diagonal, beside = [], []
    for _ in range(min(LANCZOS_STEPS, size)):
        product = multiply(steps[-1])
        diagonal.append((steps[-1].T @ product).item())
        known = np.hstack(steps)
        for _ in range(2):
            product = product - known @ (known.T @ product)
        beside.append(float(np.linalg.norm(product)))
        if beside[-1] <= LEAST_SHARE * max(diagonal):
            break
        steps.append(product / beside[-1])
    inner = beside[: len(diagonal) - 1]
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_components(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest eigenvalues of a symmetric positive matrix and their unit
    eigenvectors (columns), from its products with blocks of columns alone.

    Components that are certified early are kept out of the later polynomials,
    which would otherwise raise them above all others."""
    k = min(k, size)
    width = min(size, k + max(8, k // 2))
    cut = min(width - 1, k + (width - k) // 2)
    low = least_value(multiply, size, seed) if width < size else 0.0
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    for _ in range(MAX_ROUNDS):
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        open_ones = np.linalg.norm(product[:, :k] - block[:, :k] * values[:k], axis=0) > TOLERANCE * values[0]
        if not open_ones.any() or width == size:
            return values[:k], block[:, :k]
        done = int(np.argmax(open_ones))
        certified, rest, product = block[:, :done], block[:, done:], product[:, done:]
        # What is not wanted lies between the least value and the cut.
        low, high = min(low, values[-1]), values[cut]
        middle, half = (high + low) / 2, max((high - low) / 2, LEAST_SHARE * values[0])
        steepness = np.arccosh(max(1.0, (values[done] - middle) / half))
        degree = int(np.clip(np.log(2 * GROWTH) / max(steepness, 1e-9), 1, DEGREE))
        before, rest = rest, (product - middle * rest) / half
        for _ in range(degree - 1):
            rest = rest - certified @ (certified.T @ rest)
            before, rest = rest, 2 / half * (multiply(rest) - middle * rest) - before
        rest = rest - certified @ (certified.T @ rest)
        block = np.linalg.qr(np.hstack([certified, rest / np.linalg.norm(rest, axis=0)]))[0]
    raise RuntimeError(f"{k} components are not certified after {MAX_ROUNDS} polynomials")


def whiten(vectors: DataFrame, folder: str, k: int = 32) -> DataFrame:
    """Every vector's values on the k leading components, scaled to variance
    one over all vectors.

    `vectors` (vec_id, vector) hold whole numbers, all vectors equally many; they
    are written to `folder`, a new one, and read in every pass.  One row per vector
    and component: vec_id, component (from 1, by falling variance), n (number of
    vectors), deviation (sum over dimensions of (n x - S)^2 with the sums S,
    exact), whitened, explained (share of all variance) and identity_error, the
    greatest difference between the covariance of `whitened` and the identity.

    Rows that repeat a vector count as often as they occur.  There are fewer
    components if the vectors have fewer dimensions or vary in fewer
    directions, and no rows for an empty table or for vectors that are all equal."""
    spark = vectors.sparkSession
    vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    n = stored.count()
    first = stored.first()
    if not n or not len(first.vector):
        return spark.createDataFrame([], OUTPUT)
    size = len(first.vector)
    # Whole numbers near the mean are taken off first, so that nothing is lost by rounding.
    sums = [int(s) for s in stored.select(*(F.sum(F.col("vector")[i].cast("decimal(38,0)")) for i in range(size))).first()]
    near = np.array([s // n for s in sums])
    mean = np.array([(s - n * int(c)) / n for s, c in zip(sums, near)])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - near) - mean

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ block)).ravel()

        return _sum(stored, product).reshape(size, -1) / n

    trace = float(_sum(stored, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n
    if trace == 0:
        return spark.createDataFrame([], OUTPUT)
    values, components = leading_components(multiply, size, k)
    values = values[values > LEAST_SHARE * values[0]]
    projection = components[:, : len(values)] / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return (white.T @ white).ravel()

    covariance = _sum(stored, moments).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    rest = [s - n * int(c) for s, c in zip(sums, near)]
    squared = sum(s * s for s in rest)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1)) - near
            white = (x - mean) @ projection
            # In whole numbers of any size: sum of (n x - S)^2.
            exact = x.astype(object)
            deviation = n * n * (exact * exact).sum(axis=1) - 2 * n * (exact @ np.array(rest, object)) + squared
            count, width = white.shape
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), width)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * width, n)),
                    pa.array([d for d in deviation for _ in range(width)], pa.decimal128(38, 0)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(values / trace, count)),
                    pa.array(np.full(count * width, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return stored.mapInArrow(rows, OUTPUT)
