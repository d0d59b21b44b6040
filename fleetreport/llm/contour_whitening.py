"""Whitens embeddings along the directions in which they vary most.

The covariance is gathered by Spark in two passes over all vectors, centred before
multiplying.  Its largest eigenvalues are then found one interval after the other.
Counting the pivots' signs (inertia) says how many eigenvalues lie below any number,
which gives intervals that hold one eigenvalue or a few that almost coincide.  For
each interval, solves with shifts along a circle in the complex plane add up to a
projection onto the eigenvectors inside the circle; the projection of a few random
vectors spans them, and a Rayleigh-Ritz step takes them out.  If an interval gives
another number of eigenvectors than its inertia counts say, the job stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.integer_vectors import is_sound, matrix, whole_numbers
from fleetreport.llm.storage import stored

SCALE, OFFSET = 1024, 100_000
# Points on the upper half of each circle; the lower half mirrors them.
POINTS = 8
# Eigenvalues closer than this share of the largest one are taken out together.
CLOSE = 1e-6
# Directions with less than this share of the whole variance are rounding errors.
NO_VARIANCE = 1e-12
MOST_STEPS = 50


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for column in range(len(a) - 2):
        mirror = a[column + 1 :, column].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[column + 1 :] -= 2 * np.outer(mirror, mirror @ a[column + 1 :])
            a[:, column + 1 :] -= 2 * np.outer(a[:, column + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each shift: its negative pivots."""
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for value, square in zip(diagonal, np.concatenate([[0], beside**2])):
        pivot = value - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < 1e-300, -1e-300, pivot)
        count += pivot < 0
    return count


def eigenvalue_intervals(diagonal: np.ndarray, beside: np.ndarray, count: int) -> list[tuple[float, float, int]]:
    """``low, high, eigenvalues inside`` of intervals that hold the ``count`` largest eigenvalues, from above.

    Each end lies midway in a gap between eigenvalues, found by halving.
    """
    size = len(diagonal)
    reach = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0) + 1e-300
    low, high, wanted = np.full(size, -reach), np.full(size, reach), np.arange(size)[::-1]
    for _ in range(60):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    gaps = np.concatenate([low[:-1] - low[1:], [reach]])
    ends = np.flatnonzero(gaps > CLOSE * reach)
    found, top, start = [], low[0] + max(gaps[ends[0]] / 2, CLOSE * reach), 0
    for end in ends:
        bottom = low[end] - gaps[end] / 2
        found.append((bottom, top, end + 1 - start))
        top, start = bottom, end + 1
        if start >= count:
            break
    counted = eigenvalues_below(diagonal, beside, np.array([[low, high] for low, high, _ in found]).ravel()).reshape(-1, 2)
    return [(low, high, int(above - below)) for (low, high, _), (below, above) in zip(found, counted)]


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The unit eigenvectors whose eigenvalues lie between ``low`` and ``high``, by contour integration."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    span = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, 2 * inside + 2))))[0]
    identity = np.eye(size)
    for _ in range(MOST_STEPS):
        projected = sum(
            weight / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * identity - matrix, span)).real
            for turn, weight in zip(turns, weights)
        )
        base = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(base.T @ matrix @ base)
        span = base @ mixed
        left = np.linalg.norm(matrix @ span - span * values, axis=0)
        exact = (values > low) & (values < high) & (left < 1e-13 * np.sqrt(size))
        if exact.sum() == inside:
            return span[:, exact]
    raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {exact.sum()} eigenvectors were found")


def largest_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns; those without variance are left out."""
    trace = np.trace(covariance)
    if not trace > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    scaled = covariance / trace
    intervals = eigenvalue_intervals(*tridiagonal(scaled), min(count, len(scaled)))
    found = [eigenvectors_between(scaled, *interval) for interval in intervals if interval[1] > NO_VARIANCE]
    # One more Rayleigh-Ritz step over all intervals makes their eigenvectors orthogonal to each other.
    base = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, mixed = np.linalg.eigh(base.T @ scaled @ base)
    kept = [place for place in np.argsort(-values)[:count] if values[place] > NO_VARIANCE]
    return values[kept] * trace, base @ mixed[:, kept]


def _by_place(totals: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals)], ["place", "total"])


def _summed(rows: DataFrame, partial: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], kind: str) -> np.ndarray:
    """The sum for each place of the arrays that ``partial`` makes of parts of ``rows``."""
    found = rows.mapInArrow(partial, f"place int, total {kind}").groupBy("place").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(found)])


def _sums(rows: DataFrame, column: str, kind: str) -> tuple[int, np.ndarray]:
    """The number of rows, and the sum of each place of an array column whose arrays have one length."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = matrix(batch[column])
                yield _by_place(np.append(numbers.sum(axis=0), numbers.dtype.type(len(numbers))))

    totals = _summed(rows.select(column), add, kind)
    return (int(totals[-1]), totals[:-1]) if len(totals) else (0, totals)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; whole numbers stay exact until the division by ``n``."""
    return (n * x - sums) / n


def covariance(rows: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the places of an array column, with divisor ``n``, given their sums."""
    size = len(sums)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            away = centred(matrix(batch[column], size), n, sums)
            total += away.T @ away
        yield _by_place(total.ravel())

    return _summed(rows.select(column), multiply, "double").reshape(size, size) / n


def whiten(vectors: DataFrame, components: int = 8, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out.  Each
    entry ``c`` counts as the whole number ``x = floor(scale * c) + offset``, so that
    sums are exact.  Components are numbered from 1 by falling variance.

    * ``n``: vectors that the covariance is taken over, which are all of them.
    * ``deviation``: sum over the dimensions of ``(n * x - sum of x) ** 2``, exact; null if too large for a long.
    * ``whitened``: the centred vector along the component, divided by the standard deviation there.
    * ``explained``: the component's share of the whole variance.
    * ``identity_error``: how far the covariance of all whitened vectors is from the identity, at most.

    Vectors that are null or hold null or non-finite entries are left out.  Repeated rows
    count as often as they occur, and rows without an id keep a null.  A shorter
    vector counts as ending in zeros.  Directions without variance give no component.
    """
    x = F.transform(whole_numbers(F.col("embedding"), scale), lambda c: c.cast("long") + offset)
    rows = vectors.where(is_sound(F.col("embedding"))).select("vec_id", "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    rows = rows.withColumn("embedding", filled).select("vec_id", x.alias("x"))
    n, sums = _sums(rows, "x", "long")
    spread = covariance(rows, "x", n, sums) if n else np.zeros((0, 0))
    values, directions = largest_components(spread, components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = matrix(batch["x"], width)
            away = n * numbers - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
            deviation = pa.array((away**2).sum(axis=1), mask=~fits)
            whitened = centred(numbers, n, sums) @ directions / np.sqrt(values)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    identifier = rows.schema["vec_id"].dataType.simpleString()
    whitened = stored(rows.mapInArrow(project, f"vec_id {identifier}, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if len(values):
        left = covariance(whitened, "whitened", *_sums(whitened, "whitened", "double"))
        error = float(np.abs(left - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(value / np.trace(spread))) for value in values])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
