"""Whitening of embeddings: uncorrelated components of unit variance, in order of their share.

The tasks add up the scatter of the vectors; its pivoted Cholesky factor is small enough for the
driver, where one-sided Jacobi rotations make the factor's columns orthogonal. Their norms then
give the eigenvalues and their directions the components, as exactly as doubles allow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.session import load_table

#: Entries are rounded down to whole multiples of one 256th, so that equal vectors are found exactly.
STEPS = 256
COMPONENTS = 4
#: Jacobi sweeps over all pairs of columns; about ten suffice for a hundred columns.
MAX_SWEEPS = 60
LONG = np.iinfo(np.int64)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T`` equal to the positive semi-definite ``matrix``, one column per rank.

    Each step takes the largest variance that is left, so L is triangular once its rows are in the
    order of the steps, and stops where only rounding errors remain.
    """
    rest = np.array(matrix, np.float64)
    smallest = len(rest) * np.finfo(np.float64).eps * max(rest.diagonal(), default=0.0)
    columns = []
    while len(columns) < len(rest):
        pivot = int(np.argmax(rest.diagonal()))
        if not rest[pivot, pivot] > smallest:
            break
        columns.append(rest[pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0.0, 0.0
    return np.array(columns).reshape(len(columns), len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal; ``factor @ factor.T`` stays.

    Each turn rotates disjoint pairs of columns at once, and the turns of a sweep meet every pair.
    """
    columns = factor.T.copy()
    ring = np.arange(len(columns) + len(columns) % 2)
    half = len(ring) // 2
    tolerance = np.finfo(np.float64).eps * max(1, len(columns)) ** 0.5
    for _ in range(MAX_SWEEPS):
        rotated = False
        for _ in range(len(ring) - 1):
            one, two = ring[:half], ring[half:][::-1]
            real = (one < len(columns)) & (two < len(columns))  # an odd number leaves one column out
            one, two = one[real], two[real]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(ab) > tolerance * np.sqrt(aa * bb)
            if skew.any():
                rotated = True
                one, two, a, b, aa, bb, ab = (v[skew] for v in (one, two, a, b, aa, bb, ab))
                slope = (bb - aa) / (2 * ab)
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                columns[one] = cosine[:, None] * a - sine[:, None] * b
                columns[two] = sine[:, None] * a + cosine[:, None] * b
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not rotated:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance, falling, and their unit eigenvectors as rows; none for variance zero."""
    columns = orthogonal_columns(pivoted_cholesky(covariance)).T
    values = (columns * columns).sum(1)
    order = np.argsort(-values, kind="stable")
    vectors = columns[order] / np.sqrt(values[order])[:, None]
    largest = np.abs(vectors).argmax(1) if vectors.size else np.zeros(len(vectors), np.int64)
    return values[order], vectors * np.sign(vectors[np.arange(len(vectors)), largest])[:, None]


@dataclass(frozen=True)
class Whitening:
    """What the different vectors of a table have in common, in steps of one 256th."""

    n: int
    sums: list[int]
    total_variance: float
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """One column per component, of mean 0 and variance 1 over the vectors fitted."""
        return (steps - self.mean) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact sums of ``(n * x - sum of x) ** 2`` over each vector's entries; None beyond 64 bits."""
        rough = ((self.n * (steps - self.mean)) ** 2).sum(1)
        # whole numbers wrap around at 2 ** 64, so the sum is right wherever it fits
        off = steps * wrapped(self.n) - np.array([wrapped(s) for s in self.sums], np.int64)
        exact = (off * off).sum(1)
        fits = (rough < 1.5 * 2.0**63) & (exact >= 0)
        return [value if fit else None for value, fit in zip(exact.tolist(), fits.tolist())]


def wrapped(number: int) -> np.int64:
    return np.uint64(number % 2**64).astype(np.int64)


def whole_steps(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in steps of one 256th, one per row, and which of the vectors are finite throughout.

    A vector shorter than others of its batch is filled up with zeros; a step beyond 64 bits is the nearest long.
    """
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    entries = np.zeros((len(lengths), lengths.max(initial=0)))
    entries[np.arange(entries.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    finite = np.isfinite(entries).all(1)
    with np.errstate(over="ignore"):
        steps = np.floor(STEPS * entries[finite])
    above = steps >= 2.0**63
    whole = np.where(above, 0, np.maximum(steps, -(2.0**63))).astype(np.int64)
    whole[above] = LONG.max
    return whole, finite


def of_width(steps: np.ndarray, width: int) -> np.ndarray:
    """``steps`` with ``width`` columns; columns beyond hold zeros only."""
    return np.pad(steps[:, :width], ((0, 0), (0, max(0, width - steps.shape[1]))))


def different_vectors(vectors: DataFrame) -> DataFrame:
    """Each different vector of steps once, as bytes: two for each entry where all fit, else eight (``wide``)."""
    schema = pa.schema([("wide", pa.bool_()), ("steps", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):  # a filled-up vector is not the same as a longer one
                steps, _ = whole_steps(batch.column(0).filter(pa.array(lengths == length)))
                wide = (np.abs(steps.clip(-LONG.max)) >= 2**15).any(1)
                for is_wide, kind in ((False, "<i2"), (True, "<i8")):
                    rows = steps[wide == is_wide].astype(kind)
                    content = [row.tobytes() for row in rows]
                    yield pa.RecordBatch.from_arrays([pa.array([is_wide] * len(rows), pa.bool_()), pa.array(content, pa.binary())], schema=schema)

    return vectors.mapInArrow(encode, "wide boolean, steps binary").distinct()


def decoded(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors of ``different_vectors``, in groups of one length."""
    groups: dict[tuple[bool, int], list[bytes]] = {}
    for wide, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        groups.setdefault((wide, len(content)), []).append(content)
    for (wide, _), rows in groups.items():
        yield np.frombuffer(b"".join(rows), "<i8" if wide else "<i2").reshape(len(rows), -1).astype(np.int64)


def summed(fitted: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """The sum over all vectors of the matrices that ``add`` makes of groups of them, by row and column.

    Each task adds up its own, so only one small matrix per task is shuffled.
    """
    value = pa.int64() if kind == "long" else pa.float64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            for steps in decoded(batch):
                part = add(steps)
                shape = np.maximum(part.shape, total.shape)
                total = np.pad(total.astype(part.dtype), [(0, s - n) for s, n in zip(shape, total.shape)])
                total[: part.shape[0], : part.shape[1]] += part
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.reshape(-1), value)], ["i", "j", "value"])

    sums = fitted.mapInArrow(partial, f"i long, j long, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(r.i, r.j): r.value for r in sums.collect()}  # as many as a vector has entries, squared at most


def as_matrix(sums: dict[tuple[int, int], float], rows: int) -> np.ndarray:
    matrix = np.zeros((rows, rows))
    for place, value in sums.items():
        matrix[place] = value
    return matrix


def fit_whitening(fitted: DataFrame, components: int | None = None) -> Whitening:
    """Fit to ``different_vectors``: the first ``components``, or all that vary."""

    def counts_and_sums(steps: np.ndarray) -> np.ndarray:
        # high and low halves are summed apart: no sum of long vectors overflows
        return np.vstack([np.full(steps.shape[1] + 1, len(steps)), *[np.append(0, part.sum(0)) for part in (steps >> 32, steps & 0xFFFFFFFF)]])

    found = summed(fitted, counts_and_sums, "long")
    n = found.get((0, 0), 0)
    width = max((j for _, j in found), default=0)
    sums = [(found[1, j] << 32) + found[2, j] for j in range(1, width + 1)]
    mean = np.array([s / n for s in sums])

    def scatter(steps: np.ndarray) -> np.ndarray:
        centred = of_width(steps, width) - mean
        return centred.T @ centred

    covariance = as_matrix(summed(fitted, scatter, "double"), width) / max(n, 1)
    values, vectors = principal_components(covariance)
    return Whitening(n, sums, float(np.trace(covariance)), values[:components], vectors[:components])


def identity_error(fitted: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest deviation."""
    k = len(whitening.eigenvalues)

    def products(steps: np.ndarray) -> np.ndarray:
        # a last column of ones adds up the values themselves
        white = np.column_stack([whitening.whiten(of_width(steps, len(whitening.sums))), np.ones(len(steps))])
        return white.T @ white

    means = as_matrix(summed(fitted, products, "double"), k + 1) / max(whitening.n, 1)
    covariance = means[:k, :k] - np.outer(means[:k, k], means[:k, k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``embeddings`` (vec_id, embedding) on their first components, scaled to unit variance.

    One row per vector and component: vec_id, component (from 1, by falling variance), n (different
    vectors), deviation (the vector's squared distance from the mean in steps, times n squared; null
    beyond 64 bits), whitened, explained (the component's share of the variance) and identity_error
    (the same everywhere). Every different vector counts once in the fit, however often it occurs.

    A vector that is null or holds a null, NaN or infinite entry gives no row. A shorter vector is
    filled up with zeros. Directions without variance are no components, so equal vectors, a single
    one or an empty table give no rows. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull())
    fitted = materialize(different_vectors(rows.select("embedding")), "different-vectors")
    fit = fit_whitening(fitted, components)
    error = identity_error(fitted, fit)
    k = len(fit.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, finite = whole_steps(batch.column(1))
            steps = of_width(steps, len(fit.sums))
            repeated = pa.array(np.repeat(np.arange(len(steps)), k))
            columns = [
                batch.column(0).filter(pa.array(finite)).take(repeated),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(steps))),
                pa.array(fit.deviations(steps), pa.int64()).take(repeated),
                pa.array(fit.whiten(steps).reshape(-1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    vec_id = rows.schema["vec_id"].dataType.simpleString()
    projected = rows.mapInArrow(project, f"vec_id {vec_id}, component int, deviation long, whitened double")
    shares = F.array(*[F.lit(float(e / fit.total_variance)) for e in fit.eigenvalues]).cast("array<double>")
    return projected.select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first four whitened components."""
    return whiten(load_table(spark, base_dir, "embeddings"))
