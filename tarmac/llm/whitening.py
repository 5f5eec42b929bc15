"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are the tall matrix A. Each pass sums the Gram matrix of its
rows over all tasks and takes the Cholesky factor R; solving with R makes the
rows' columns nearly orthonormal, and the next pass does so for what is left. A
small shift keeps the first factor defined where columns almost depend on each
other. The product of the factors is the R of A = QR, whose singular vectors
and values are the components and their spread. Only matrices of dimension by
dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

PASSES = 3
COMPONENTS = 32

# A direction with a smaller share of the largest singular value counts as constant.
_NO_SPREAD = 1e-9


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: rows, exact sums, and the components as columns by falling eigenvalue.

    `explained` are the eigenvalues' shares of the whole variance, and
    `identity_error` how far the covariance of the whitened rows is from the identity.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or empty, holds only finite numbers and has the most frequent length."""
    whole = F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf"))), F.lit(False))
    finite = rows.where(whole & (F.size(vector) > 0))
    usual = finite.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(vector) == (usual["length"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum `part`, a fixed number of values for any matrix of rows, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    partial = vectors.mapInArrow(run, f"cell int, value {kind}")
    exact = F.sum(F.col("value").cast("decimal(38,0)")) if kind == "long" else F.sum("value")
    return [row["total"] for row in partial.groupBy("cell").agg(exact.alias("total")).orderBy("cell").collect()]


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean, from whole numbers, so that a large mean costs no digits."""
    return (x - (sums // n).astype(np.int64)) - (sums % n).astype(np.float64) / n


def fit(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS, passes: int = PASSES) -> Whitening | None:
    """Learn from all rows of whole-number vectors of one length; None if there are none.

    Directions without spread are left out, so there may be fewer components.
    """
    rows = vectors.select(F.col(vector).cast("array<long>"))
    n = rows.count()
    if not n:
        return None
    sums = np.array([int(s) for s in _summed(rows, lambda x: x.sum(axis=0), "long")], object)
    size = len(sums)

    def gram(inverse: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            q = _centred(x, n, sums) @ inverse
            return q.T @ q

        return np.array(_summed(rows, part, "double")).reshape(-1, inverse.shape[1])

    factor = inverse = np.eye(size)
    for attempt in range(passes):
        product = gram(inverse)
        spread = np.trace(product)
        if not spread:
            return Whitening(n, tuple(sums), np.empty((size, 0)), np.empty(0), np.empty(0))
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps * np.linalg.norm(product, 2) if attempt == 0 else 0.0
        upper = _cholesky(product, min(shift, 1e-8 * spread))
        factor, inverse = upper @ factor, np.linalg.solve(upper.T, inverse.T).T
    _, spreads, directions = np.linalg.svd(factor)
    eigenvalues = spreads**2 / n
    kept = min(components, int((spreads > _NO_SPREAD * spreads[0]).sum()))
    found = Whitening(n, tuple(sums), directions[:kept].T, eigenvalues[:kept], eigenvalues[:kept] / eigenvalues.sum())
    covariance = gram(_projection(found)) / n
    return Whitening(found.n, found.sums, found.components, found.eigenvalues, found.explained, float(abs(covariance - np.eye(kept)).max()))


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of `gram` plus a shift, which grows until the factor exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def _projection(model: Whitening) -> np.ndarray:
    return model.components / np.sqrt(model.eigenvalues)


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "vector") -> DataFrame:
    """Replace `vector` (whole numbers, as in `fit`) by `whitened`, its coordinates on the components.

    All rows and other columns are kept; a column named `whitened` is replaced.
    Without a model, or for a null vector, it is null.
    """
    kept = rows.drop("whitened")
    if model is None:
        return kept.withColumn("whitened", F.lit(None).cast("array<double>")).drop(vector)
    others = [c for c in kept.columns if c != vector]
    sums, projection = np.array(model.sums, object), _projection(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(0)
            values = iter((_centred(_matrix(given.drop_null()), model.n, sums) @ projection) if given.null_count < len(given) else ())
            whitened = pa.array([next(values) if known else None for known in given.is_valid().to_pylist()], pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns[1:], whitened], [*others, "whitened"])

    quoted = [f"`{name.replace('`', '``')}`" for name in others]
    types = kept.select(*quoted).schema.add("whitened", ArrayType(DoubleType()))
    return kept.select(F.col(vector).cast("array<long>"), *quoted).mapInArrow(run, types)


def component_rows(rows: DataFrame, model: Whitening | None, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row per vector and component: its coordinate, and how the component and the fit stand.

    `deviation` is the squared distance between n times the vector and the sums
    of all vectors, an exact whole number; null if it is too large for a long.
    Without a model there are no rows.
    """
    n, sums, explained, error = (model.n, model.sums, model.explained.tolist(), model.identity_error) if model else (0, (), [], 0.0)
    whole = "decimal(38,0)"
    gaps = F.zip_with(vector, F.array(*[F.lit(int(s)) for s in sums]).cast("array<decimal(19,0)>"), lambda x, s: (x.cast("decimal(19,0)") * F.lit(n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast(whole), lambda total, gap: (total + gap * gap).cast(whole)).try_cast("long")
    whitened = whiten(rows.select(vec_id, vector, deviation.alias("deviation")), model, vector)
    return whitened.select(vec_id, "deviation", F.posexplode("whitened").alias("place", "coordinate")).select(
        vec_id, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", F.col("coordinate").alias("whitened"),
        F.element_at(F.array(*[F.lit(e) for e in explained]).cast("array<double>"), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
