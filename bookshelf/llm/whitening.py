"""Whitening of vectors by the covariance of the distinct ones, each weighted by its copies.

Whole-number vectors repeat, so equal ones are counted first and every later step sees each once.
Its count, or one, is its weight in the fit. Tasks add up weighted products of vectors that are
centred already, and only these sums, a matrix whatever the number of rows, reach the driver. Each
distinct vector is whitened once and goes back to all rows that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookshelf.llm.stored import stored

COMMON = 1_000  # a vector with more than this part of all rows is common; there are fewer than this many


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors of one length: their sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one in each column, divided by the square root of its variance
    explained: np.ndarray  # share of each component in the whole variance


def whole_vectors(vectors: DataFrame, vec_id: str, components: str, factor: int, offset: int) -> DataFrame:
    """(vec_id, x): each component times ``factor``, rounded down, plus ``offset``.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    x = F.col(components).cast("array<double>")
    # The comparison is false for infinities and, as NaN counts as largest, for NaN.
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & usable).select(
        F.col(vec_id).alias("vec_id"), F.transform(x, lambda c: F.floor(c * factor) + F.lit(offset)).alias("x"))


def _keyed(x: Column) -> list[Column]:
    """128 bits that stand for a vector, so that rows needn't carry it to be joined."""
    return [F.xxhash64(x).alias("key"), F.xxhash64(F.lit(1), x).alias("check")]


def _by_length(batch: pa.RecordBatch, column: str):
    """(length, which rows, matrix) for the vectors of each length in a batch."""
    lists = batch.column(column)
    lengths, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        values = flat if len(rows) == len(lengths) else flat[np.repeat(lengths == length, lengths)]
        yield length, rows, values.reshape(-1, length)


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length, the sum of the weights of ``vectors`` (x, weight) and the exact weighted sum of each dimension."""
    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for size, rows, x in _by_length(batch, "x"):
                own = weights[rows]
                totals[size] = totals.get(size, 0) + np.append(own @ x, own.sum())
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * (size + 1), pa.int32()), pa.array(range(size + 1), pa.int32()),
                                              pa.array(total)], names=["size", "i", "total"])

    found: dict[int, np.ndarray] = {}
    for size, i, total in vectors.select("x", "weight").mapInArrow(add, "size int, i int, total long") \
            .groupBy("size", "i").agg(F.sum("total")).collect():
        found.setdefault(size, np.zeros(size + 1, np.int64))[i] = total
    return {size: (int(total[-1]), total[:-1]) for size, total in found.items()}


def _covariance(vectors: DataFrame, column: str, centres: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length, the weighted covariance of a column of ``vectors``, centred before it is multiplied.

    ``centres`` gives the sum of weights and the sum of each dimension. Each task sends one matrix.
    """
    def multiply(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for size, rows, x in _by_length(batch, column):
                n, sums = centres[size]
                centred = _centred(x, n, sums)
                totals[size] = totals.get(size, 0) + (centred * weights[rows, None]).T @ centred
        for size, total in totals.items():
            i, j = np.triu_indices(size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)),
                                              pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                             names=["size", "i", "j", "total"])

    found = {size: np.zeros((size, size)) for size in centres}
    for size, i, j, total in vectors.select(column, "weight").mapInArrow(multiply, "size int, i int, j int, total double") \
            .groupBy("size", "i", "j").agg(F.sum("total")).collect():
        found[size][i, j] = found[size][j, i] = total / centres[size][0]
    return found


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n`` without the rounding that large equal parts of both would bring."""
    if x.dtype.kind == "f":
        return x - sums / n
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of ``(n * x - sums) ** 2`` over the dimensions of each vector."""
    reach = int(np.abs(x - sums // n).max(initial=0)) + 1
    if (n * reach) ** 2 * x.shape[1] < 2 ** 63:
        whole = sums // n
        apart = n * (x - whole) - (sums - n * whole)
        return pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0))
    apart = x.astype(object) * n - sums.astype(object)
    return pa.array([int(total) for total in (apart * apart).sum(1)], pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The first ``components`` principal components for each length in ``vectors`` (x, weight).

    Dimensions that depend on others add no variance of their own, so there may be fewer.
    """
    centres = _sums(vectors)
    found = {}
    for size, variance in _covariance(vectors, "x", centres).items():
        values, directions = np.linalg.eigh(variance)
        values, directions = values[::-1], directions[:, ::-1]
        kept = min(components, int((values > values[0] * size * 1e-13).sum()) if values[0] > 0 else 0)
        found[size] = Whitening(*centres[size], directions[:, :kept] / np.sqrt(values[:kept]),
                                values[:kept] / max(np.trace(variance), 1e-300))
    return found


def whiten(vectors: DataFrame, components: int, by_count: bool = True) -> tuple[DataFrame, DataFrame]:
    """Whitened ``vectors`` (vec_id, x of whole numbers), and what the fit of each length found.

    The first table has vec_id, size (the vector's length), deviation (the exact sum over its
    dimensions of ``(n * x - sums) ** 2``) and whitened, its value for each of at most ``components``
    components. The second has size, n, explained (share of the variance for each component) and
    identity_error, the largest difference between the covariance of the whitened vectors and the
    identity. With ``by_count`` a vector weighs as much as it has copies in the fit, else 1.

    Vectors of different lengths are fitted apart. Repeated rows stay, and a null id is kept. If all vectors
    are equal there is no component, and ``whitened`` is empty. An empty table gives two empty ones.
    """
    spark = vectors.sparkSession
    counted = vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(counted.select("x", "copies", (F.col("copies") if by_count else F.lit(1).cast("long")).alias("weight"),
                                     *_keyed(F.col("x"))), "distinct-vectors")
    fits = fit_whitening(distinct, components)

    def transform(batches):
        for batch in batches:
            for size, rows, x in _by_length(batch, "x"):
                fit = fits[size]
                values = _centred(x, fit.n, fit.sums) @ fit.components
                ends = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
                own = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [own.column("key"), own.column("check"), own.column("copies"), own.column("weight"),
                     pa.array(np.full(len(rows), size, np.int32)), _deviations(x, fit.n, fit.sums),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                    names=["key", "check", "copies", "weight", "size", "deviation", "whitened"])

    once = stored(distinct.mapInArrow(transform, "key long, check long, copies long, weight long, size int, "
                                                 "deviation decimal(38,0), whitened array<double>"), "whitened-vectors")
    report = []
    for size, fit in fits.items():
        k = fit.components.shape[1]
        own = _covariance(once.where(F.col("size") == size), "whitened", {k: (fit.n, np.zeros(k))})[k] if k else np.eye(0)
        report.append((size, fit.n, fit.explained.tolist(), float(np.abs(own - np.eye(k)).max(initial=0))))
    fitted = spark.createDataFrame(report, "size int, n long, explained array<double>, identity_error double")

    # Rows of a common vector stay where they are and meet it there; no other vector has many rows.
    total = once.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") * COMMON > total
    rows = vectors.select("vec_id", *_keyed(F.col("x")))
    common, values = once.where(is_common), ["vec_id", "size", "deviation", "whitened"]
    found = rows.join(F.broadcast(common), ["key", "check"]).select(*values).unionByName(
        rows.join(F.broadcast(common.select("key", "check")), ["key", "check"], "left_anti")
        .join(once.where(~is_common), ["key", "check"]).select(*values))
    return found, fitted
