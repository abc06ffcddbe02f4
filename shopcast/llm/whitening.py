"""Embeddings along their main components, scaled to unit variance.

The components are eigenvectors of the covariance of all distinct vectors. They are found by the
block Jacobi-Davidson method without ever building the covariance: Spark multiplies it with a few
vectors at a time, in one pass over the data. Each outer step takes the best eigenvector estimates
from a small search space, keeps those whose residual has fallen to double precision, and widens
the space by a correction for each of the others, for which MINRES solves the projected equation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of, cut

ROUNDING = 64 * np.finfo(float).eps   # residual, relative to the largest eigenvalue, that rounding leaves
INNER_STEPS = 8
OUTER_STEPS = 200
BLOCK_ROWS = 4096
ADDING_TASKS = 4
Products = Callable[[np.ndarray], np.ndarray]


def _minres(times: Products, right: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Approximate solutions of ``times(x) = right``, column by column but multiplied together."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    goal, eta = tolerance * beta, beta.copy()
    v, v_old = right / np.maximum(beta, tiny), np.zeros_like(right)
    x, w, w_old = (np.zeros_like(right) for _ in range(3))
    beta = np.zeros_like(beta)
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    for _ in range(steps):
        product = times(v)
        alpha = (v * product).sum(axis=0)
        product -= alpha * v + beta * v_old
        beta_new = np.linalg.norm(product, axis=0)
        delta = c * alpha - c_old * s * beta
        size = np.maximum(np.hypot(delta, beta_new), tiny)
        w, w_old = (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / size, w
        c, c_old, s, s_old = delta / size, c, beta_new / size, s
        x += c * eta * w
        eta = -s * eta
        if (np.abs(eta) <= goal).all():
            break
        v, v_old, beta = product / np.maximum(beta_new, tiny), v, beta_new
    return x


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that add to ``basis`` what ``new`` has beyond it."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def largest_eigenpairs(times: Products, dimensions: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and eigenvectors of a symmetric positive matrix.

    ``times`` multiplies the matrix with the columns it is given. The search space holds at most
    eight vectors for each one sought.
    """
    start = np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, count + 8)))
    basis = np.linalg.qr(start)[0]
    images = times(basis)
    for _ in range(OUTER_STEPS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if basis.shape[1] > 7 * count:
            turn = turn[:, :2 * count]
            basis, images, values = basis @ turn, images @ turn, values[:2 * count]
            turn = np.eye(len(values))
        found, best = basis @ turn[:, :count], values[:count]
        residuals = images @ turn[:, :count] - best * found
        open_ = np.linalg.norm(residuals, axis=0) > ROUNDING * max(values[0], 0)
        if not open_.any():
            return best, found
        shift = best[open_]

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - found @ (found.T @ x)
            x = times(x) - shift * x
            return x - found @ (found.T @ x)

        new = _orthonormal(_minres(projected, -residuals[:, open_], INNER_STEPS, 0.01), basis)
        if not new.shape[1]:  # the space already holds all directions that the matrix has
            new = _orthonormal(residuals[:, open_], basis)
            if not new.shape[1]:
                return best, found
        basis, images = np.hstack([basis, new]), np.hstack([images, times(new)])
    raise ArithmeticError(f"eigenvectors have not converged in {OUTER_STEPS} steps")


def _added(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum of ``part(vectors)`` over all blocks: each task adds up its own, then a few add theirs."""
    schema = pa.schema([("total", pa.binary())])

    def adding(read: Callable[[bytes], np.ndarray]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for row in batch.column(0):
                    values = read(row.as_py())
                    total = values if total is None else total + values
            if total is not None:
                yield batch_of(schema, [total.tobytes()])
        return add

    def flat(total: bytes) -> np.ndarray:
        return np.frombuffer(total, np.float64)

    sums = (blocks.select("block")
            .mapInArrow(adding(lambda b: part(flat(b).reshape(-1, dimensions)).ravel()), "total binary")
            .repartition(ADDING_TASKS).mapInArrow(adding(flat), "total binary").collect())
    return np.sum([flat(r.total) for r in sums], axis=0)


def _grid_points(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, point)``: whole-number coordinates of each vector whose entries are all finite numbers."""
    schema = pa.schema([("id", pa.int64()), ("point", pa.binary())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1)
            coordinates = np.floor(scale * entries.flatten().to_numpy()).astype(np.int64).tobytes()
            ends = 8 * np.cumsum(entries.value_lengths().to_numpy())
            yield batch_of(schema, batch.column(0), [coordinates[a:b] for a, b in zip([0, *ends[:-1]], ends)])

    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return (vectors.filter(finite & (F.size(entries) > 0)).select(F.col(id_col).cast("long").alias("id"), entries.alias("v"))
            .mapInArrow(place, "id long, point binary"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("n", pa.int64()), ("shortest", pa.int64()), ("longest", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            points = batch.column(0).slice(at, BLOCK_ROWS).to_pylist()
            sizes = [len(p) // 8 for p in points]
            block = np.frombuffer(b"".join(points), np.int64).astype(np.float64).tobytes()
            yield batch_of(schema, [len(points)], [min(sizes)], [max(sizes)], [block])


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
             scale: int = 64) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``, a row for each component.

    Entries are first rounded down to multiples of ``1 / scale``, so that equal vectors are known
    as such and sums are exact. ``n`` distinct vectors, each counted once, give mean and covariance.
    ``deviation`` is the squared distance from the mean in grid units, times ``n`` squared;
    ``explained`` the component's share of the variance; ``identity_error`` how far the covariance
    of the whitened distinct vectors is from the identity.

    Vectors that are null or empty or hold a null or non-finite entry give no rows. Repeated rows
    each get theirs. Directions without variance are no components, so an empty table, or one
    with a single distinct vector, gives no rows. Vectors of different lengths raise a ValueError,
    deviations beyond 64 bits an OverflowError. Other columns are not read.
    """
    points = _grid_points(vectors, id_col, vector_col, scale)
    blocks = cut(points.select("point").distinct()
                 .mapInArrow(_blocks, "n long, shortest long, longest long, block binary")).persist()
    n, d, longest = blocks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.min("shortest"), F.max("longest")).first()
    if d != longest:
        raise ValueError(f"vectors have between {d} and {longest} entries")
    values, axes, explained, error, sums = np.zeros(0), np.zeros((0, 0)), [], 0.0, np.zeros(0)
    if n > 1:
        sums = _added(blocks, lambda x: x.sum(axis=0), d)
        if np.abs(sums).max() >= 2 ** 53:
            raise OverflowError("coordinates are too large to be added exactly")
        mean = sums / n
        total = _added(blocks, lambda x: np.square(x - mean).sum(keepdims=True), d)[0] / n

        def covariance_times(columns: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ columns)

            return _added(blocks, part, d).reshape(columns.shape) / n

        values, axes = largest_eigenpairs(covariance_times, d, min(components, d))
        varied = values > d * ROUNDING * values[0]
        values, axes = values[varied], axes[:, varied]
        axes = axes / np.sqrt(values)
        explained = values / total

        def moments(x: np.ndarray) -> np.ndarray:
            w = np.hstack([(x - mean) @ axes, np.ones((len(x), 1))])
            return w.T @ w

        k = len(values)
        second = _added(blocks, moments, d).reshape(k + 1, k + 1) / n
        error = float(np.abs(second[:k, :k] - np.outer(second[k, :k], second[k, :k]) - np.eye(k)).max())
    blocks.unpersist()
    k, exact_sums = len(values), sums.astype(np.int64)
    schema = pa.schema([("id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows or not k:
                continue
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64).reshape(rows, d)
            if (np.square(n * x.astype(np.float64) - sums).sum(axis=1) >= 2.0 ** 63).any():
                raise OverflowError("a squared deviation exceeds 64 bits")
            deviation = np.square(n * x - exact_sums).sum(axis=1)
            yield batch_of(schema, batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                           np.tile(np.arange(1, k + 1), rows), np.full(rows * k, n), np.repeat(deviation, k),
                           ((x - sums / n) @ axes).ravel(), np.tile(explained, rows), np.full(rows * k, error))

    return points.mapInArrow(project, "id long, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
