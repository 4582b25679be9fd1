"""Whitening of embeddings: centred, turned to their main directions, each scaled to variance one.

The directions come from a shifted CholeskyQR. Each pass over the vectors sums a Gram
matrix, a small square matrix whatever the number of rows, and the rows of the next pass are divided
by its Cholesky factor. After two or three passes they are orthonormal, and the product of
the factors has the singular values and right singular vectors of the whole matrix. Unlike the
eigenvalues of the covariance itself, these stay accurate where directions differ by many
orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Passes after which the factors are taken as they are; two or three are usual, and one or two more
#: where some direction has no variance.
MOST_PASSES = 8

_ROUNDING = np.finfo(np.float64).eps / 2


def fixed_point(vector: Column | str, steps: int) -> Column:
    """A vector as whole numbers of ``1 / steps``, rounded down, so that sums don't depend on their order.

    Entries that aren't finite or don't fit a long become null.
    """
    def whole(entry: Column) -> Column:
        scaled = F.lit(float(steps)) * entry.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, whole)


def complete(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is there, isn't empty and holds no null."""
    return vectors.where((F.size("vector") > 0) & F.forall("vector", lambda entry: entry.isNotNull()))


def _matrix(table: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """An array column as one row of numbers per vector."""
    return table[column].flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all batches of ``rows``: added up in each task, then by cell in Spark."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for table in tables:
            if table.num_rows:
                part = measure(table)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(cells.collect())])


def gram(rows: DataFrame, column: str, prepared: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray:
    """The products of all pairs of columns, summed over all vectors in ``column``."""
    def measure(table: pa.RecordBatch) -> np.ndarray:
        x = prepared(_matrix(table, column))
        return x.T @ x

    cells = _summed(rows.select(column), measure, "double")
    side = int(len(cells) ** 0.5)
    return cells.reshape(side, side)


def _triangle(products: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor; a small multiple of the identity is added if asked for or needed."""
    d = len(products)
    shift = 11 * (n * d + d * (d + 1)) * _ROUNDING * np.linalg.norm(products, 2)
    while True:
        try:
            return np.linalg.cholesky(products + (shift * np.eye(d) if shifted else 0)).T
        except np.linalg.LinAlgError:
            shift, shifted = shift * (10 if shifted else 1), True


@dataclass(frozen=True)
class Whitening:
    """What ``fitted`` learnt: ``n`` vectors with these ``sums`` for each dimension, the main
    ``directions`` (one a row) with their ``variances``, largest first, and the variance of all directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def applied(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with a column ``whitened``: the place of each along every direction, variance one.

        Takes complete vectors of as many entries as the fitted ones; others are left out. A column of
        the name ``whitened`` is replaced.
        """
        vectors = complete(vectors).where(F.size("vector") == len(self.sums)).drop("whitened")
        n, sums, turn = self.n, self.sums, (self.directions / np.sqrt(self.variances)[:, None]).T

        def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in tables:
                places = _centred(_matrix(table), n, sums) @ turn
                ends = pa.array(np.arange(table.num_rows + 1) * turn.shape[1], pa.int32())
                yield table.append_column("whitened", pa.ListArray.from_arrays(ends, pa.array(places.ravel())))

        return vectors.mapInArrow(run, T.StructType([*vectors.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean; whole numbers far from zero lose no digits."""
    return (n * x - sums) / n


def fitted(vectors: DataFrame, components: int) -> Whitening | None:
    """Find up to ``components`` main directions of the column ``vector``, an array of whole numbers.

    Vectors that are null or hold a null are left out, as are those of another length than most have.
    Repeated rows count each, and other columns are ignored. Directions without variance are never
    returned, so there may be fewer, or none if all vectors are equal. Each direction's largest entry is
    positive. Without any vector the result is None. Entries times rows must stay below 2**63.
    """
    vectors = complete(vectors)
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    rows = vectors.where(F.size("vector") == size).select("vector")
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if int(largest) * n >= 2**63:
        raise ValueError(f"entries up to {largest} in {n} rows are too large for exact sums; use fewer steps")
    sums = _summed(rows, lambda table: _matrix(table).sum(axis=0), "bigint")

    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        x = _centred(x, n, sums).T
        for factor in factors:
            x = np.linalg.solve(factor.T, x)
        return x.T

    total, product = 0.0, np.eye(size)
    for done in range(MOST_PASSES):
        products = gram(rows, "vector", orthogonalised)
        if not done:
            total = float(np.trace(products)) / n
            if total == 0:
                return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
        factors.append(_triangle(products, n, shifted=not done))
        product = factors[-1] @ product
        _, lengths, directions = np.linalg.svd(product)
        real = lengths > lengths[0] * size * 8 * _ROUNDING
        near_one = np.abs(np.linalg.eigvalsh(products) - 1) < 0.5
        if done and near_one.sum() >= real.sum():
            break
    kept = directions[real][:components]
    kept = kept * np.sign(kept[np.arange(len(kept)), np.abs(kept).argmax(axis=1)])[:, None]
    return Whitening(n, sums, kept, lengths[real][:components] ** 2 / n, total)


def identity_error(whitened: DataFrame, n: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, by its worst entry."""
    products = gram(whitened, "whitened")
    return float(np.abs(products / n - np.eye(len(products))).max(initial=0))
