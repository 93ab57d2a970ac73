"""Whitening of integer vectors along their strongest principal components.

Spark adds up the mean and the covariance over the distinct vectors; only sums whose
size is set by the number of dimensions reach the driver.  The strongest components
are found there by contour integration:

1. The signs of the pivots of ``covariance - shift`` count the eigenvalues above a
   shift.  Bisection over shifts finds an interval that holds exactly the wanted ones.
2. Solves at complex shifts around the interval, summed by quadrature, project random
   vectors onto the eigenvectors inside it, and Rayleigh-Ritz takes those apart.
3. The result is accepted once it has as many eigenvalues as the pivots counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root

#: Quadrature points on the upper half of the contour.
CONTOUR_POINTS = 12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues are above ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny
    pivot, found = diagonal[0] - shift, 0
    for own, square in zip([*diagonal[1:], np.inf], [*squares, 0.0]):
        found += pivot > 0
        pivot = own - shift - square / (pivot or tiny)
    return int(found)


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """(low, high, number inside): the largest eigenvalues, at least ``wanted``, cut off at a gap."""
    diagonal, squares = tridiagonal(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max())
    for inside in range(wanted, len(matrix)):
        low, high = -reach, reach
        for _ in range(30):
            middle = (low + high) / 2
            above = count_above(diagonal, squares, middle)
            if above == inside:
                return middle, 1.01 * reach, inside
            low, high = (middle, high) if above > inside else (low, middle)
    return -1.01 * reach, 1.01 * reach, len(matrix)


def strongest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix, wanted = matrix / scale, min(wanted, size)
    low, high, inside = _interval(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    steps = radius * np.exp(0.5j * np.pi * (points + 1))
    basis = np.random.default_rng(0).normal(size=(size, min(size, 2 * inside + 8)))
    for _ in range(100):
        shifted = [np.linalg.solve((centre + step) * np.eye(size) - matrix, basis) for step in steps]
        basis = np.linalg.qr(sum(w / 2 * (step * part).real for w, step, part in zip(weights, steps, shifted)))[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
        if len(found) == inside and error < 4 * size * np.finfo(float).eps:
            return values[found[:wanted]] * scale, basis[:, found[:wanted]]
    raise ArithmeticError(f"{len(found)} of {inside} components settled")


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.  ``components`` are unit columns, strongest first; components without variance are left out."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.n, 1)) @ self.components / np.sqrt(self.values)


def _matrix(weights: pd.Series, terms: int) -> np.ndarray:
    out = np.zeros((len(weights), terms), np.int64)
    for row, values in zip(out, weights):
        row[: len(values)] = values
    return out


def _mean_product(rows: DataFrame, n: int, terms: int, centred) -> np.ndarray:
    """The mean of ``centred(vector)`` times itself over all rows, summed within tasks first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            own = centred(_matrix(batch["weights"], terms))
            total = total + own.T @ own
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": i, "j": j, "product": total.ravel()})

    summed = rows.mapInPandas(products, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("s"))
    table = summed.toPandas().sort_values(["i", "j"])
    size = int(table["i"].max()) + 1
    return table["s"].to_numpy().reshape(size, size) / n


def fit(rows: DataFrame, components: int) -> Whitening:
    """Fit on the distinct ``weights`` (array<bigint>, without nulls) of ``rows``.

    Repeated vectors count once.  Shorter vectors lack the later dimensions, which
    count as zero.  Without rows, or where all vectors are equal, no component is left.
    """
    checkpoint_root(rows.sparkSession)
    distinct = rows.select("weights").distinct().checkpoint()
    sums = distinct.select(F.posexplode("weights").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).toPandas()
    n, terms = distinct.count(), int(sums["i"].max()) + 1 if len(sums) else 0
    total = sums.sort_values("i")["s"].to_numpy(np.int64)
    if not terms:
        return Whitening(n, total, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = total / n
    covariance = _mean_product(distinct, n, terms, lambda x: x - mean)
    values, vectors = strongest_components((covariance + covariance.T) / 2, components)
    varies = values > 8 * terms * np.finfo(float).eps * np.trace(covariance)
    values, vectors = values[varies], vectors[:, varies]
    model = Whitening(n, total, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    if not len(values):
        return model
    whitened = _mean_product(distinct, n, terms, model.apply)
    error = float(np.abs(whitened - np.eye(len(values))).max())
    return Whitening(n, total, values, vectors, model.explained, error)


def with_whitened(rows: DataFrame, model: Whitening, name: str = "whitened") -> DataFrame:
    """``rows`` with a column of their ``weights`` on each component, scaled to variance 1 over the fitted vectors."""

    @F.pandas_udf("array<double>")
    def whitened(weights: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(_matrix(weights, len(model.sums)))))

    return rows.withColumn(name, whitened("weights"))


def squared_deviation(weights, model: Whitening):
    """Exact sum over dimensions of (n * x - sum of x)^2 as a column; null where it leaves the range of a bigint."""
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with(weights, sums, lambda x, s: F.coalesce(x, F.lit(0)) * F.lit(model.n) - s)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
