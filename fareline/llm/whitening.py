"""Whitening of vectors along the leading components of their covariance.

Entries are first rounded down to steps of ``1 / STEPS``. The covariance is taken over
each distinct vector once, so copies have no weight, and is centred before multiplying.
Spark adds it up from one matrix for each task; only that one matrix, as wide as the vectors,
reaches the driver. Its leading eigenvectors come from contour integration (FEAST):

1. Inertia counts of the shifted covariance find intervals that hold the wanted eigenvalues
   and end in the gaps between them.
2. Gauss quadrature over complex shifted solves, along a circle through both ends of an
   interval, projects trial vectors onto the eigenvectors inside; Rayleigh-Ritz extracts these,
   and both steps repeat until the residuals vanish.
3. As many eigenvalues must be found as the inertia counts promise, so none is missed.

Null vectors and those with a null or non-finite entry take no part, nor do vectors of another
length than most (ties go to the shorter length) or with entries too large for a long integer.
Repeated rows keep one result each. Directions without variance give no component, so there can be fewer than
asked for; without vectors, or with copies of one vector only, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

STEPS = 256
COMPONENTS = 4
#: Eigenvalues below this part of the largest one count as zero.
NO_VARIANCE = 1e-12
#: Eigenvalues closer than this part of the largest one are searched for together.
TIED = 1e-8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            x /= size
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, above = 1.0, 0
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        pivot = d - shift - e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def eigenvalue(diagonal: np.ndarray, off: np.ndarray, index: int, low: float, high: float) -> float:
    """The eigenvalue with ``index`` larger ones, by bisection on the counts."""
    for _ in range(60):
        middle = (low + high) / 2
        if count_above(diagonal, off, middle) > index:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def components_inside(a: np.ndarray, low: float, top: float, promised: int, points: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``promised`` eigenvalues of ``a`` between ``low`` and ``top``, falling, and their eigenvectors as columns."""
    size, centre, radius = len(a), (low + top) / 2, (top - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(points)
    turns = np.exp(0.5j * np.pi * (nodes + 1))  # the upper half of the circle; the lower one is its mirror image
    trial = np.random.default_rng(0).normal(size=(size, min(size, promised + 4)))
    last = np.inf
    for _ in range(rounds):
        projected = np.zeros_like(trial)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - a, trial)
            projected += 0.5 * weight * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        found, mix = np.linalg.eigh(basis.T @ a @ basis)
        trial = basis @ mix
        inside = np.flatnonzero((found > low) & (found < top))[::-1]
        left = np.abs(a @ trial[:, inside] - trial[:, inside] * found[inside]).max(initial=0)
        if len(inside) == promised and (left < 1e-15 or left > last / 2):  # rounding is all that is left
            return found[inside], trial[:, inside]
        last = left if len(inside) == promised else np.inf
    raise ArithmeticError(f"{len(inside)} eigenvalues found where the inertia count promises {promised}")


def leading_components(a: np.ndarray, k: int, points: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the positive semidefinite ``a``, falling, and their eigenvectors as columns.

    Values that are too close to be told apart share an interval, which is searched whole.
    """
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(a), 0))
    a = a / scale
    diagonal, off = tridiagonal(a)
    high = np.abs(a).sum(1).max() * 1.01
    values, directions, done, gap_above = [], [], 0, high
    following = eigenvalue(diagonal, off, 0, -high, high)
    largest = following
    while done < min(k, len(a)) and following > NO_VARIANCE * largest:
        first, promised, gap = following, 0, 0.0
        while gap < TIED * largest and done + promised < len(a):
            last, promised = following, promised + 1
            following = eigenvalue(diagonal, off, done + promised, -high, high) if done + promised < len(a) else -high
            gap = last - following
        margin = min(gap, gap_above) / 2
        if count_above(diagonal, off, last - margin) != done + promised:
            raise ArithmeticError("the inertia counts disagree")
        found = components_inside(a, last - margin, first + margin, promised, points)
        values.append(found[0])
        directions.append(found[1])
        done, gap_above = done + promised, gap
    values, directions = np.concatenate(values)[:k], np.concatenate(directions, axis=1)[:, :k]
    some = values > NO_VARIANCE * largest
    return values[some] * scale, directions[:, some]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` with the vectors of the most common length in whole steps."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        f"forall(v, c -> c is not null and not isnan(c) and abs(c) < {2.0 ** 62 / STEPS!r})")
    usable = usable.select("vec_id", F.expr(f"transform(v, c -> floor(c * {STEPS}D))").alias("x"))
    sizes = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return usable.where(F.size("x") == (sizes[0]["size"] if sizes else 0))


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The squared distance of each of the ``n``-fold rows from ``sums``; null beyond the range of a long integer."""
    largest = max(int(np.abs(x).max(initial=0)), 1)
    room = 2 ** 62 // (max(largest, *map(abs, sums)) * largest * len(sums))
    rows = x if room else x.astype(object)
    own = (rows * rows).sum(1)
    mixed = rows @ np.array(sums, dtype=rows.dtype)
    fixed = sum(s * s for s in sums)
    exact = [n * n * int(a) - 2 * n * int(b) + fixed for a, b in zip(own, mixed)]
    return [value if value < 2 ** 63 else None for value in exact]


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``n`` counts the distinct vectors, ``deviation`` is the exact squared distance of ``n`` times the stepped
    vector from their sum, ``explained`` the component's part of the variance, and ``identity_error``
    the largest difference between the covariance of all whitened distinct vectors and the identity.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = usable_vectors(vectors).where("size(x) > 0")
    fit = rows.select("x").distinct().checkpoint()
    # One row for each entry of a vector, however many vectors there are.
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"), F.count(F.lit(1)).alias("n")).collect()
    if not sums:
        return spark.createDataFrame([], schema)
    n, sums = sums[0]["n"], [int(row["sum"]) for row in sorted(sums, key=lambda row: row["pos"])]
    mean = np.array([s / n for s in sums])

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["x"].to_numpy()) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"i": range(len(mean)), "products": list(total)})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": parts["i"].iloc[:1], "products": [np.sum(parts["products"].to_list(), axis=0)]})

    line = "i int, products array<double>"
    matrix = fit.mapInPandas(products, line).groupBy("i").applyInPandas(added, line).orderBy("i").collect()
    covariance = np.array([row["products"] for row in matrix]) / n
    values, directions = leading_components((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    explained = values / np.trace(covariance)
    names = [f"w{c}" for c in range(len(values))]

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame((np.stack(batch["x"].to_numpy()) - mean) @ scaled, columns=names)

    pairs = [(a, b) for a in range(len(names)) for b in range(a + 1)]
    spread = fit.mapInPandas(whiten, ", ".join(f"{name} double" for name in names))
    spread = spread.agg(*[F.covar_pop(names[a], names[b]) for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for value, (a, b) in zip(spread, pairs))

    def result(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, k = np.stack(batch["x"].to_numpy()), len(values)
                yield pd.DataFrame({
                    "vec_id": np.repeat(batch["vec_id"].to_numpy(), k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": n,
                    "deviation": pd.array(exact_deviation(x, n, sums), "Int64").repeat(k),
                    "whitened": ((x - mean) @ scaled).ravel(), "explained": np.tile(explained, len(x)), "identity_error": error,
                })

    return rows.mapInPandas(result, schema)
