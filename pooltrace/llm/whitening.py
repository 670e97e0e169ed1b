"""Whitening of vectors by their main components.

The components are eigenvectors of the vectors' covariance V, found by
Chebyshev-filtered subspace iteration.  V itself is never formed: each step
multiplies it with a block of columns Q in one distributed pass that sums
Xcᵀ(Xc Q) over the centred vectors.  A polynomial recurrence over such passes
damps the lower end of the spectrum, whose bounds a few Lanczos steps find.  QR
and Rayleigh-Ritz then give components and their residuals, until these show
that every wanted component is exact.

The driver only holds matrices as tall as a vector is long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.llm.common import stored

GUARD = 16  # columns beside the wanted ones
DEGREE = 8
LANCZOS_STEPS = 10
TOLERANCE = 1e-13
LEAST_SHARE = 1e-12  # a smaller eigenvalue, as a share of the largest, counts as none


@dataclass
class Components:
    """What whitening needs, and how well it holds."""

    n: int
    sums: list[int]
    vectors: np.ndarray  # one column for each component
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of an array that ``part`` gives for every batch of vectors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                total = total + part(np.stack(batch["vector"].to_list()).astype(np.float64))
        if not np.isscalar(total):
            yield pd.DataFrame({"total": [total.ravel()]})

    places = vectors.select("vector").mapInPandas(partial, "total array<double>").select(F.posexplode("total"))
    return np.array([r[1] for r in sorted(places.groupBy("pos").agg(F.sum("col")).collect())])


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    return np.linalg.qr(columns)[0]


def _lower_bound(multiply: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A number that no eigenvalue is below, from a few Lanczos steps."""
    basis = [_orthonormal(rng.standard_normal((size, 1)))]
    diagonal, beside = [], []
    for _ in range(min(LANCZOS_STEPS, size)):
        following = multiply(basis[-1])
        diagonal.append(float((basis[-1].T @ following)[0, 0]))
        known = np.hstack(basis)
        for _ in range(2):
            following = following - known @ (known.T @ following)
        beside.append(float(np.linalg.norm(following)))
        if beside[-1] <= TOLERANCE * abs(diagonal[0]):
            break
        basis.append(following / beside[-1])
    small, ends = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(small[0] - beside[-1] * abs(ends[-1, 0])))


def _damped(multiply, columns: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``columns``, small on ``low`` to ``high``."""
    half, middle = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - middle)
    before, now = columns, (multiply(columns) - middle * columns) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (multiply(now) - middle * now) - scale * following * before
        scale = following
    return now


def main_components(vectors: DataFrame, count: int) -> Components | None:
    """The ``count`` main components of ``vectors(vector)``, or as many as there are.

    Vectors are arrays of whole numbers, all of one length and without nulls.
    None if there is no vector.
    """
    vectors = stored(vectors.select("vector"), "whitening-vectors")
    sums = sorted(
        vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).collect()
    )
    if not sums:
        return None
    n, sums = sums[0]["n"], [r["sum"] for r in sums]
    middle, size = np.array([s / n for s in sums]), len(sums)

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - middle
            return centred.T @ (centred @ columns)

        return _summed(vectors, part).reshape(columns.shape) / n

    total = float(_summed(vectors, lambda rows: ((rows - middle) ** 2).sum(axis=1).sum(keepdims=True))[0]) / n
    rng = np.random.default_rng(0)
    block = min(size, count + GUARD)
    low = _lower_bound(multiply, size, rng) if block < size else 0.0
    columns, last = _orthonormal(rng.standard_normal((size, block))), np.inf
    while True:
        product = multiply(columns)
        values, turn = np.linalg.eigh(columns.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        wanted = values[:count] > max(LEAST_SHARE * values[0], 0)
        wrong = np.linalg.norm(product - columns * values, axis=0)[:count][wanted].max(initial=0)
        # Done when exact, or when rounding keeps residuals from falling further.
        if wrong <= TOLERANCE * values[0] or (wrong > last / 2 and wrong <= 1e3 * TOLERANCE * values[0]):
            break
        last, high = wrong, max(values[-1], low + 1e-3 * (values[0] - low))
        columns = _orthonormal(_damped(multiply, columns, low, high, values[0]))
    found = columns[:, :count][:, wanted], values[:count][wanted]
    scales = found[0] / np.sqrt(found[1])

    def covariance(rows: np.ndarray) -> np.ndarray:
        white = (rows - middle) @ scales
        return white.T @ white

    error = np.abs(_summed(vectors, covariance) / n - np.eye(len(found[1])).ravel()).max(initial=0) if wanted.any() else 0.0
    return Components(n, sums, *found, total, float(error))


def whitened(vector: Column, components: Components) -> Column:
    """Each vector's centred projections on the components, scaled to variance 1."""
    middle = np.array([s / components.n for s in components.sums])
    scales = components.vectors / np.sqrt(components.variances)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(vectors.to_list()).astype(np.float64) - middle) @ scales))

    return project(vector)


def deviation(vector: Column, components: Components) -> Column:
    """Exact sum of ``(n * x - sum)^2`` over a vector of whole numbers; null if no long can hold it."""
    sums = F.array(*map(F.lit, components.sums)).cast("array<bigint>")
    apart = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(components.n)), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
