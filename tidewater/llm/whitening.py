"""Whitening of embeddings on their leading principal components.

The components are eigenvectors of the covariance, which is never built:
Jacobi-Davidson only asks for products of the covariance with a few vectors
at a time, and each product is one pass of Spark over the vectors.  The
search space is improved by correction equations, solved by a few MINRES
steps for all wanted components at once, and components are locked when
their residual is down to rounding errors.

Vectors are fitted in whole numbers, ``floor(64 * entry) + 1,000,000``, so
that equal vectors count once and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize, ship_by_value
from tidewater.sources.tables import read_table

COMPONENTS = 16
#: Whole-number steps in one unit of an entry, and what is added to make them positive.
STEPS, SHIFT = 64, 1_000_000
#: A component is locked at this residual, as a share of the largest eigenvalue.
LOCKED = 1e-14
#: MINRES steps for a correction, and the most vectors in the search space, as a multiple of the wanted components.
INNER_STEPS, SPACE = 8, 6
#: Search steps before a residual that rounding keeps above ``LOCKED`` is accepted as it is.
MOST_STEPS = 60
#: Eigenvalues below this share of the largest are no directions of the data.
NO_SPREAD = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def against(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """An orthonormal base of what ``block`` adds to the orthonormal ``basis``."""
    for _ in range(2):    # the second pass removes what rounding left
        block = block - basis @ (basis.T @ block)
        u, size, _ = np.linalg.svd(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300), full_matrices=False)
        block = u[:, size > 1e-8]
    return block


def corrections(product: Product, values: np.ndarray, residuals: np.ndarray, fixed: np.ndarray, steps: int) -> np.ndarray:
    """MINRES solutions t of (V - value) t = -residual outside the space of ``fixed``, one column each."""
    outside = lambda block: block - fixed @ (fixed.T @ block)
    norm = lambda block: np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    old, new = np.zeros_like(residuals), outside(-residuals)
    beta = norm(new)
    new, rest, found = new / beta, beta.copy(), np.zeros_like(residuals)
    d_old, d_new = np.zeros_like(new), np.zeros_like(new)
    c_old, s_old, c, s, link = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        step = outside(product(new) - new * values)
        alpha = (new * step).sum(axis=0)
        step = step - alpha * new - link * old
        following = norm(step)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third clears its last entry.
        far, near = s_old * link, c * c_old * link + s * alpha
        head = c * alpha - s * c_old * link
        size = np.maximum(np.hypot(head, following), 1e-300)
        c_old, s_old, c, s = c, s, head / size, following / size
        direction = (new - near * d_new - far * d_old) / size
        found, rest = found + c * rest * direction, -s * rest
        d_old, d_new = d_new, direction
        old, new, link = new, step / following, following
    return outside(found)


def leading_components(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors, of the symmetric matrix behind ``product``."""
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = against(locked, np.random.default_rng(1).standard_normal((size, wanted)))
    images, largest, tries = product(basis), 0.0, 0
    while len(values) < wanted:
        tries += 1
        inner = basis.T @ images
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        largest = max(largest, theta[0])
        open_ = min(wanted - len(values), len(theta))
        residuals = images[:, :open_] - basis[:, :open_] * theta[:open_]
        whole = basis.shape[1] + len(values) == size     # nothing is left to search
        done = np.linalg.norm(residuals, axis=0) <= LOCKED * largest
        n = open_ if whole or tries >= MOST_STEPS or done.all() else int(np.argmin(done))
        if n:
            locked, values = np.column_stack([locked, basis[:, :n]]), np.append(values, theta[:n])
            basis, images, residuals, theta = basis[:, n:], images[:, n:], residuals[:, n:], theta[n:]
        if len(values) == wanted:
            break
        keep = wanted * (SPACE - 1)
        basis, images = basis[:, :keep], images[:, :keep]
        fixed = np.column_stack([locked, basis[:, :residuals.shape[1]]])
        better = corrections(product, theta[:residuals.shape[1]], residuals, fixed, INNER_STEPS)
        better = against(np.column_stack([locked, basis]), better)
        if not better.shape[1]:
            better = against(np.column_stack([locked, basis]), np.random.default_rng(tries).standard_normal((size, wanted)))
        images = images - locked @ (locked.T @ images)
        fresh = product(better)
        basis, images = np.column_stack([basis, better]), np.column_stack([images, fresh - locked @ (locked.T @ fresh)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, one to a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors, added up by Spark."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                now = part(_matrix(batch.column("x"))).ravel()
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total], pa.list_(pa.from_numpy_dtype(total.dtype)))})

    sums = (vectors.select("x").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at"))
    return sums.column("value").to_numpy()


def whiten(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error``, a row per vector and component.

    Vectors that are null, or hold a null, NaN or infinite entry, are left out; so are those that have another
    length than most.  ``n`` is the number of different vectors, which the components are fitted on,
    ``deviation`` the squared distance of a vector from their mean times ``n`` squared (null beyond 63 bits).
    ``whitened`` is the vector's place along the component in standard deviations, ``explained`` the component's
    share of the variance, and ``identity_error`` how far the covariance of the whitened vectors is from the
    identity at most.  Directions in which the vectors do not differ are no components, so equal vectors, or no
    vectors, give no rows.  Repeated rows are returned as often as they come.
    """
    finite = F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))
    whole = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    rows = vectors.where(finite).select(F.col(key).alias("key"), whole.alias("x"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fitted = materialize(rows.select("x").distinct(), "vectors")
    lengths = fitted.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None or not lengths["size"]:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    size, n = lengths["size"], lengths["count"]
    fitted, rows = (df.where(F.size("x") == size) for df in (fitted, rows))

    sums = _total(fitted, lambda x: x.sum(axis=0), "long")
    middle, rest = sums // n, sums % n     # the mean is middle + rest / n, without the rounding of large numbers
    centred = lambda x: (x - middle) - rest / n
    spread = _total(fitted, lambda x: (centred(x) ** 2).sum(axis=0)).sum() / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x):
            x = centred(x)
            return x.T @ (x @ block)
        return _total(fitted, part).reshape(block.shape) / n

    values, axes = leading_components(product, size, components)
    real = values > NO_SPREAD * spread
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)

    def covariance(x):
        y = centred(x) @ axes
        return y.T @ y
    error = float(np.abs(_total(fitted, covariance).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def deviation(x: np.ndarray) -> pa.Array:
        x = x - middle
        if float(np.abs(x).max(initial=0) + 1) * n < (2.0 ** 62 / size) ** 0.5:
            return pa.array(((n * x - rest) ** 2).sum(axis=1))
        exact = ((n * x.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([int(d) if d < 2 ** 63 else None for d in exact], pa.int64())

    def place(batches):
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, size), np.int64)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            full = lambda value: np.full(len(x) * k, value)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": full(n), "deviation": deviation(x).take(each), "whitened": (centred(x) @ axes).ravel(),
                "explained": np.tile(values / spread, len(x)), "identity_error": full(error)})

    return rows.mapInArrow(place, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components."""
    return whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


ship_by_value(__name__)
