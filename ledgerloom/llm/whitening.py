"""Whitens embeddings: decorrelated components of unit variance, largest variance first.

Vectors are whole numbers (embeddings on a fixed grid), so counts and sums are exact whatever
the order of rows.  The covariance is over each distinct vector once.

Spark adds up sums, then centred products, in two passes over the distinct vectors; what reaches the
driver is a few matrices of dimension x dimension.  There, contour integration (FEAST) finds the
leading components: a quadrature of solves with the complex shifted covariance projects onto the
eigenvectors of one interval, a Rayleigh-Ritz step takes them apart, and inertia counts place the
intervals in gaps of the spectrum and prove that none is missed.

Rows whose vector is null or holds a null are left out; repeated rows stay, each with its result.
Vectors of different lengths are an error.  A direction without variance has no component, so equal
vectors alone give none.  Other columns are kept; those named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W

#: Eigenvalues that one contour encloses at most, unless they lie too close to be separated.
PER_INTERVAL = 12
QUADRATURE_POINTS = 16
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``components``: one unit vector per column, by falling ``variances``.  ``identity_error`` is the largest
    absolute entry of the whitened vectors' covariance minus the identity, as measured over the distinct vectors."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums) @ self.components / np.sqrt(self.variances)


# ------------------------------------------------------------------ eigenvalue intervals

def inertia(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that counts the eigenvalues of a symmetric matrix below a value.

    The matrix is brought to tridiagonal form once; each count then takes one pass over the
    pivots of its shifted factorisation, of which as many are negative as eigenvalues lie below."""
    t = matrix.copy()
    for k in range(len(t) - 2):
        v = t[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            t[k + 1:] -= 2 * np.outer(v, v @ t[k + 1:])
            t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ v, v)
    diagonal, beside = np.diag(t), np.diag(t, -1) ** 2
    least = max(np.abs(t).max(), np.finfo(float).tiny) * EPS**2

    def below(value: float) -> int:
        pivot, negative = 1.0, 0
        for a, b in zip(diagonal, np.r_[0.0, beside]):
            pivot = a - value - b / pivot
            pivot = pivot if abs(pivot) > least else -least
            negative += pivot < 0
        return negative

    return below


def intervals(below: Callable[[float], int], low: float, high: float, resolution: float) -> list[tuple[float, float, int]]:
    """``(low, high, eigenvalues)`` from the top down, cut in the widest gaps found.

    An interval much wider than the eigenvalues in it is narrowed first, so that no bound lies close to one of them
    in proportion to its width.  Eigenvalues closer than ``resolution`` stay together."""
    inside = below(high) - below(low)
    if not inside:
        return []
    grid = np.linspace(low, high, 66)
    counts = np.array([below(g) for g in grid]) - below(low)
    first, last = np.flatnonzero(counts == 0)[-1], np.flatnonzero(counts == inside)[0]
    if last - first < 16 and high - low > resolution:
        spare = grid[last] - grid[first]
        return intervals(below, max(low, grid[first] - spare), min(high, grid[last] + spare), resolution)
    if inside <= PER_INTERVAL or high - low <= resolution:
        return [(low, high, inside)]
    gap = max((np.flatnonzero(counts == c) for c in np.unique(counts) if 0 < c < inside), key=len)
    cut = float((grid[gap[0]] + grid[gap[-1]]) / 2)
    return intervals(below, cut, high, resolution) + intervals(below, low, cut, resolution)


def feast(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    d, scale = len(matrix), np.abs(matrix).sum(0).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    solvers = [(w * radius * t, np.linalg.inv((centre + radius * t) * np.eye(d) - matrix)) for w, t in zip(weights, turns)]
    space = np.random.default_rng(7).standard_normal((d, min(d, 2 * count + 8)))
    best, found, idle = np.inf, None, 0
    while idle < 10:
        space, _ = np.linalg.qr(sum((w * (inverse @ space)).real for w, inverse in solvers))
        values, mix = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ mix
        hit = (values > low) & (values < high)
        error = np.linalg.norm(matrix @ space[:, hit] - space[:, hit] * values[hit], axis=0).max(initial=0) / scale
        if hit.sum() == count and error < best / 1.1:
            best, found, idle = error, space[:, hit], 0
        else:
            idle += 1
    if found is None or best > 1e-10:
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")
    return found


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    reach = np.abs(covariance).sum(0).max(initial=0)
    if not reach:
        return np.zeros(0), np.zeros((len(covariance), 0))
    found, held = [], 0
    for low, high, count in intervals(inertia(covariance), -0.01 * reach, 1.01 * reach, 1e-6 * reach):
        found.append(feast(covariance, low, high, count))
        held += count
        if held >= most:
            break
    basis, _ = np.linalg.qr(np.hstack(found))
    values, mix = np.linalg.eigh(basis.T @ covariance @ basis)
    order = [i for i in np.argsort(-values)[:most] if values[i] > len(covariance) * EPS * reach]
    return values[order], (basis @ mix)[:, order]


# ------------------------------------------------------------------ sums over all vectors

def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    """Vectors as the rows of a matrix of whole numbers."""
    if isinstance(vectors, pd.Series):
        return np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), -1)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = len(flat) // max(len(vectors), 1)
    if set(vectors.value_lengths().to_pylist()) - {width}:
        raise ValueError("vectors of different lengths")
    return flat.reshape(len(vectors), width)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _sum(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``measure`` (a flat array for a batch of vectors) over all vectors.

    Each task adds up its own, a few tasks add up theirs, and the driver adds those."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(pa.RecordBatch.from_arrays([pa.array([measure(_matrix(b.column(0)))])], ["v"]) for b in batches if len(b))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).sum(0)
            if total is not None and len(total) != len(part):
                raise ValueError("vectors of different lengths")
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["v"])

    schema = f"v array<{kind}>"
    rows = vectors.mapInArrow(partial, schema).repartition(16).mapInArrow(add, schema).collect()
    return np.sum([r.v for r in rows], axis=0) if rows else None


def fit(vectors: DataFrame, column: str, components: int = 16) -> Whitening | None:
    """The whitening of all distinct vectors in ``column``; None when there are no vectors."""
    distinct = W.publish(vectors.select(column).where(_whole(column)).distinct(), W.new_run_folder(vectors.sparkSession, "vectors"))
    sums = _sum(distinct, lambda x: np.r_[len(x), x.sum(0)], "bigint")
    if sums is None:
        return None
    n, sums = int(sums[0]), sums[1:]
    d = len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        return (x.T @ x).ravel()

    covariance = _sum(distinct, lambda x: products(_centred(x, n, sums)), "double").reshape(d, d) / n
    variances, found = leading_components((covariance + covariance.T) / 2, components)
    model = Whitening(n, sums, found, variances, float(np.trace(covariance)), 0.0)
    if not len(variances):
        return model
    white = _sum(distinct, lambda x: products(model.project(x)), "double").reshape(len(variances), -1) / n
    return Whitening(n, sums, found, variances, model.total_variance, float(np.abs(white - np.eye(len(white))).max()))


def _whole(column: str):
    return F.col(column).isNotNull() & ~F.exists(column, lambda c: c.isNull())


def whiten(vectors: DataFrame, model: Whitening, column: str) -> DataFrame:
    """``vectors`` with ``whitened`` (one number per component) and ``deviation``: the squared distance
    from the mean times ``n`` squared, a whole number."""
    @F.pandas_udf("whitened array<double>, deviation bigint")
    def apply(series: pd.Series) -> pd.DataFrame:
        x = _matrix(series)
        away = model.n * x - model.sums
        if len(x) and float(np.abs(away).max()) ** 2 * x.shape[1] >= 2**63:
            deviation = [int(v) for v in (away.astype(object) ** 2).sum(1)]
        else:
            deviation = (away**2).sum(1)
        return pd.DataFrame({"whitened": list(model.project(x)), "deviation": deviation})

    return vectors.drop("whitened", "deviation").where(_whole(column)).withColumn("_w", apply(column)).select("*", "_w.*").drop("_w")
