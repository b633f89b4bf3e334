"""Whitened vectors against the same steps over all rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookshelf.llm import queries, whitening


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, x array<long>, size string, n string")


def _expected(x, weights, components):
    x = x.astype(float)
    centre = (x * weights[:, None]).sum(0) / weights.sum()
    variance = ((x - centre) * weights[:, None]).T @ (x - centre) / weights.sum()
    values, directions = np.linalg.eigh(variance)
    order = np.argsort(-values)[:components]
    return (x - centre) @ directions[:, order] / np.sqrt(values[order]), values[order] / np.trace(variance)


@pytest.mark.parametrize("by_count", [True, False])
def test_copies_weigh_as_asked_and_get_equal_values(spark, by_count):
    random = np.random.default_rng(3)
    once = random.integers(-50, 50, (40, 5)) * [9, 5, 3, 2, 1] + 1_000_000
    x = np.concatenate([once, np.repeat(once[:1], 60, 0), once[5:9]])
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(x)] + [(None, x[0].tolist(), "a", "b")]
    found, fits = whitening.whiten(_table(spark, rows), 3, by_count)
    distinct, counts = np.unique(np.vstack([x, x[:1]]), axis=0, return_counts=True)
    values, explained = _expected(distinct, counts if by_count else np.ones(len(distinct)), 3)
    wanted = {tuple(d): v for d, v in zip(distinct.tolist(), values)}
    got = found.collect()
    assert len(got) == len(rows)
    signs = np.sign(np.array(got[0].whitened) * wanted[tuple(x[got[0].vec_id or 0].tolist())])
    n, sums = (len(rows), np.vstack([x, x[:1]]).sum(0)) if by_count else (len(distinct), distinct.sum(0))
    for r in got:
        own = x[r.vec_id or 0]
        assert np.allclose(np.array(r.whitened) * signs, wanted[tuple(own.tolist())], atol=1e-9)
        assert int(r.deviation) == int(((n * own - sums) ** 2).sum())
    fit = fits.first()
    assert fit.n == n and np.allclose(fit.explained, explained) and fit.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [5, 5], "", ""), (2, [5, 5], "", ""), (3, [1, 2, 3], "", ""), (4, [3, 2, 1], "", ""),
            (5, [10 ** 15, 0, 0, 0], "", ""), (6, [0, 10 ** 15, 0, 0], "", "")]
    found, fits = whitening.whiten(_table(spark, rows), 32)
    got = {r.vec_id: r for r in found.collect()}
    assert got[1].whitened == got[2].whitened == [] and got[1].deviation == 0
    assert np.allclose(np.abs(got[3].whitened), [1]) and got[4].whitened == [-v for v in got[3].whitened]
    assert int(got[5].deviation) == 2 * 10 ** 30
    assert {r["size"]: r.n for r in fits.collect()} == {2: 2, 3: 2, 4: 2}
    found, fits = whitening.whiten(_table(spark, rows).limit(0), 32)
    assert found.isEmpty() and fits.isEmpty()


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [])]
    found = whitening.whole_vectors(spark.createDataFrame(rows, "id int, e array<float>"), "id", "e", 64, 1_000_000)
    assert [tuple(r) for r in found.collect()] == [(1, [1_000_032, 999_999])]


def test_embeddings_are_whitened(spark, data_root):
    base = f"{data_root}/sf0.001"
    found = queries.whitened_vectors(spark, base)
    n = spark.read.parquet(f"{base}/embeddings.parquet").count()
    rows = found.groupBy("component").agg(F.count("*").alias("rows"), F.avg("whitened").alias("mean"),
                                          F.var_pop("whitened").alias("variance")).orderBy("component").collect()
    assert [r.component for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.rows == n and abs(r.mean) < 1e-9 and abs(r.variance - 1) < 1e-6 for r in rows)
