"""Whitening of embeddings: components without correlation and with unit variance.

The spectrum of the covariance is kept current while vectors arrive.  Each task condenses
its centred vectors and adds them as rank-one updates to the eigendecomposition it has;
tasks' spectra are combined by the same updates.  A last pass over the vectors projects
them on the basis found and solves the small remaining problem (Rayleigh-Ritz), which
leaves only rounding errors.  What a task or the driver holds depends on the number of
dimensions, not of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import packed, ship_package, stored, unpacked
from lakeops.llm.vectors import as_matrix, is_usable, longest

MERGED_AT_ONCE = 32  # spectra that one task combines
_EPS = np.finfo(float).eps
_SPECTRUM = "count bigint, mean array<double>, values array<double>, basis array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(weights / (poles - x)) = 0, and ``gaps[i, j]`` = poles[i] - root j.

    The poles are ascending and distinct, the weights positive; one root lies above each pole and
    below the next.  Roots are sought as distances from the nearer pole, which keeps
    the gaps accurate.  Each step fits a pole on either side and solves a quadratic; a
    step that leaves the known interval becomes a bisection.
    """
    n = len(poles)
    ends = np.append(poles, poles[-1] + weights.sum() * (1 + 4 * _EPS))  # the last root has no pole above it
    power = np.append(weights, 0.0)[:, None]
    below = np.arange(n + 1)[:, None] <= np.arange(n)
    column = np.arange(n)
    half = (ends[1:] - ends[:-1]) / 2
    middle = 1 + (power / ((ends[:, None] - ends[:-1]) - half)).sum(axis=0)
    near = np.where(middle > 0, column, column + 1)
    from_near = ends[:, None] - ends[near]
    low, high = np.where(middle > 0, 0.0, -half), np.where(middle > 0, half, 0.0)
    at = (low + high) / 2
    for _ in range(80):
        gaps = from_near - at
        terms = power / gaps
        slopes = terms / gaps
        value = 1 + terms.sum(axis=0)
        done = (np.abs(value) <= 8 * _EPS * n * (1 + np.abs(terms).sum(axis=0))) | (high - low <= 2 * _EPS * np.abs(at))
        if done.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        a, b = gaps[column, column], gaps[column + 1, column]
        s, t = (slopes * below).sum(axis=0) * a * a, (slopes * ~below).sum(axis=0) * b * b
        constant = value - s / a - t / b
        linear = constant * (a + b) + s + t
        root = np.sqrt(np.maximum(linear * linear - 4 * constant * a * b * value, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear <= 0, (linear - root) / (2 * constant), 2 * a * b * value / (linear + root))
        moved = at + step
        inside = (moved > low) & (moved < high)
        at = np.where(done, at, np.where(inside, moved, (low + high) / 2))
    return ends[near] + at, (from_near - at)[:n]


def rank_one(values: np.ndarray, basis: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding the outer product of ``direction`` with itself.

    Eigenpairs that the update does not touch stay as they are (deflation): those at right
    angles to it, and all but one of several with the same eigenvalue.
    """
    z = basis.T @ direction
    size = z @ z
    if not size:
        return values, basis
    tiny = 8 * _EPS * max(values[-1], size)
    basis = basis.copy()
    active = z * z > tiny * _EPS
    at = np.flatnonzero(active)
    for i, j in zip(at[:-1], at[1:], strict=True) if (np.diff(values[at]) <= tiny).any() else ():
        if values[j] - values[i] <= tiny:  # turn both eigenvectors so that only the second meets the update
            r = np.hypot(z[i], z[j])
            c, s = z[j] / r, z[i] / r
            basis[:, i], basis[:, j] = c * basis[:, i] - s * basis[:, j], s * basis[:, i] + c * basis[:, j]
            z[i], z[j] = 0.0, r
            active[i] = False
    poles = values[active]
    roots, gaps = secular_roots(poles, z[active] ** 2)
    # Weights for which the roots are exact, so that the eigenvectors are orthogonal.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    weights = np.abs(np.prod(gaps / apart, axis=1))
    vectors = (np.sign(z[active]) * np.sqrt(weights))[:, None] / gaps
    basis[:, active] = basis[:, active] @ (vectors / np.linalg.norm(vectors, axis=0))
    values = values.copy()
    values[active] = roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Count and mean of vectors, and the eigendecomposition of their scatter around the mean."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @staticmethod
    def empty(width: int) -> Spectrum:
        return Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))

    def _updated(self, count: int, mean: np.ndarray, directions: np.ndarray) -> Spectrum:
        """Add ``count`` vectors whose scatter around ``mean`` is the sum of the directions' outer products."""
        total = self.count + count
        shift = mean - self.mean
        values, basis = self.values, self.basis
        for direction in (*directions, shift * np.sqrt(self.count * count / total)):
            values, basis = rank_one(values, basis, direction)
        return Spectrum(total, self.mean + shift * (count / total), values, basis)

    def add(self, rows: np.ndarray) -> Spectrum:
        """Take in vectors; more than there are dimensions are first condensed by an orthogonal triangulation."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        return self._updated(len(rows), mean, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors."""
        if not self.count or not other.count:
            return self if self.count else other
        return self._updated(other.count, other.mean, (other.basis * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self) -> pa.RecordBatch:
        lists = [pa.array([v.ravel()], pa.list_(pa.float64())) for v in (self.mean, self.values, self.basis)]
        return pa.RecordBatch.from_arrays([pa.array([self.count], pa.int64()), *lists], names=["count", "mean", "values", "basis"])

    @staticmethod
    def read(count: int, mean: list[float], values: list[float], basis: list[float]) -> Spectrum:
        return Spectrum(count, np.array(mean), np.array(values), np.array(basis).reshape(len(values), -1))


def spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """Spectrum of the vectors in the first column of a stored table."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(width)
        for batch in batches:
            if batch.num_rows:
                found = found.add(as_matrix(batch.column(0), width).astype(float))
        if found.count:
            yield found.row()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (Spectrum.read(*row.values()) for batch in batches for row in batch.to_pylist())
        found = reduce(Spectrum.merge, parts, Spectrum.empty(width))
        if found.count:
            yield found.row()

    parts = vectors.rdd.getNumPartitions()
    found = vectors.mapInArrow(summarise, _SPECTRUM)
    while parts > 1:
        parts = -(-parts // MERGED_AT_ONCE)
        found = found.repartition(parts).mapInArrow(combine, _SPECTRUM)
    row = found.first()
    return Spectrum.read(*row) if row else Spectrum.empty(width)


def projected_covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the vectors' projections on the columns of ``basis``; only sums of products leave the tasks."""
    size = basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            inside = (as_matrix(batch.column(0), len(mean)) - mean) @ basis
            total += inside.T @ inside
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["products"])

    cells = vectors.mapInArrow(products, "products array<double>").select(F.posexplode("products").alias("cell", "value"))
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size * size)
    out[summed["cell"].to_numpy()] = summed["value"].to_numpy()
    return out.reshape(size, size) / count


def _largest(rows: np.ndarray) -> int:
    return max(int(rows.max(initial=0)), -int(rows.min(initial=0)))


def entry_sums(vectors: DataFrame, width: int) -> list[int]:
    """Exact sum of each entry of the whole-number vectors in the first column."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=object)
        for batch in batches:
            rows = as_matrix(batch.column(0), width)
            fits = _largest(rows) * len(rows) < 1 << 63
            total += (rows if fits else rows.astype(object)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.decimal128(38, 0)))], names=["sums"])

    parts = vectors.mapInArrow(add, "sums array<decimal(38,0)>").select(F.posexplode("sums").alias("i", "part"))
    found = {r.i: int(r.total) for r in parts.groupBy("i").agg(F.sum("part").alias("total")).collect()}
    return [found.get(i, 0) for i in range(width)]


def _deviations(rows: np.ndarray, sums: list[int], count: int) -> pa.Array:
    """Sum over dimensions of (count * entry - sum)**2 per row, exact; NULL beyond 38 digits."""
    widest = count * _largest(rows) + max(map(abs, sums), default=0)
    if widest * widest * len(sums) < 1 << 63:
        apart = count * rows - np.array(sums, dtype=np.int64)
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    apart = count * rows.astype(object) - np.array(sums, dtype=object)
    return pa.array([v if v < 10**38 else None for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, vec_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, their values on the strongest ``components``, in place of the vector.

    Entries are first rounded down to multiples of 1 / ``scale``.  The components are
    those of all different vectors, each counted once, so copies have no weight.  Further
    columns: ``n`` (different vectors), ``deviation`` (squared distance from their mean, in
    whole steps, times ``n`` squared), ``explained`` (each component's share of the variance) and
    ``identity_error`` (largest entry by which the whitened vectors' covariance differs
    from the identity).  Rows whose vector is NULL or has a NULL or non-finite entry are
    left out.  Shorter vectors end in zeros.  Directions without variance are no
    components, so a table of equal vectors gives empty lists.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = packed(vectors, vector=vec_col).filter(is_usable("vector"))
    rows = rows.withColumn("vector", F.transform("vector", lambda c: F.floor(c.cast("double") * scale)))
    different = stored(rows.select("vector").distinct(), "distinct-vectors")
    width = longest(different, "vector")
    found = spectrum(different, width)
    total, n = entry_sums(different, width), found.count
    mean = np.array([t / n for t in total])
    basis = np.linalg.qr(found.basis)[0]
    if width and n:
        values, turn = np.linalg.eigh(projected_covariance(different, mean, basis, n))
        values, basis = values[::-1], (basis @ turn)[:, ::-1]
    else:
        values = np.zeros(0)
    kept = int((values[:components] > 1e-12 * values.sum()).sum()) if values.sum() > 0 else 0
    maps = basis[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(projected_covariance(different, mean, maps, n) - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            entries = as_matrix(batch.column(0), width)
            flat = pa.array(((entries - mean) @ maps).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * kept), flat)
            yield pa.RecordBatch.from_arrays([lists, _deviations(entries, total, n), batch.column(1)],
                                             names=["whitened", "deviation", "rest"])

    made = rows.mapInArrow(project, f"whitened array<double>, deviation decimal(38,0), rest {rows.schema['rest'].dataType.simpleString()}")
    shares = F.array(*[F.lit(float(v)) for v in values[:kept] / values.sum()]).cast("array<double>")
    return unpacked(made, [c for c in vectors.columns if c != vec_col], {}, {
        "whitened": F.col("whitened"), "n": F.lit(n).cast("bigint"), "deviation": F.col("deviation"),
        "explained": shares, "identity_error": F.lit(error)})
