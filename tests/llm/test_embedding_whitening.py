"""Whitened embeddings against plain numpy and exact whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm.embedding_whitening import orthogonal_columns, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size,rank", [(1, 1), (6, 6), (9, 4), (40, 40)])
def test_components_are_eigenvectors(size, rank):
    scales = np.logspace(0, -6, rank)
    factor = np.random.default_rng(size).normal(size=(size, rank)) * scales
    matrix = factor @ factor.T
    cholesky = pivoted_cholesky(matrix)
    assert cholesky.shape == (size, rank) and np.allclose(cholesky @ cholesky.T, matrix, atol=1e-13 * matrix.max())
    turned = orthogonal_columns(cholesky)
    assert np.allclose(turned.T @ turned, np.diag((turned**2).sum(0)), atol=1e-13 * matrix.max())
    values, vectors = principal_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-14 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * values[0])


def expected_rows(rows: list[tuple], components: int) -> dict:
    """By the definition, with exact sums: the fit counts every different vector once."""
    steps = {
        (i, at): [math.floor(256 * float(np.float32(c))) for c in vector]
        for at, (i, vector, _) in enumerate(rows)
        if vector is not None and all(c is not None and math.isfinite(c) for c in vector)
    }
    fitted = [list(x) for x in sorted({tuple(x) for x in steps.values()})]
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    centred = np.array([[x - s / n for x, s in zip(row, sums)] for row in fitted])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for (i, at), x in steps.items():
        deviation = sum((n * v - s) ** 2 for v, s in zip(x, sums))
        for c in range(components):
            e, vector = values[-1 - c], vectors[:, -1 - c]
            white = float(np.dot([v - s / n for v, s in zip(x, sums)], vector) / e**0.5)
            found.setdefault((i, c + 1), []).append((n, deviation, abs(white), e / values.sum()))
    return found


def test_whitening_equals_its_definition(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(60, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(100, vectors[0], None), (100, vectors[0], "x"), (None, vectors[1], "x"), (101, None, "x")]
    rows += [(102, [None, *vectors[2][1:]], "x"), (103, [math.nan] * 6, "x"), (104, [math.inf, *vectors[2][1:]], "x")]
    result = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), 4).collect()
    found = {}
    for r in result:
        found.setdefault((r.vec_id, r.component), []).append((r.n, r.deviation, abs(r.whitened), r.explained))
    expected = expected_rows(rows, 4)
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        assert len(found[key]) == len(own)
        for a, b in zip(sorted(found[key]), sorted(own)):
            assert a[:2] == b[:2] and np.allclose(a[2:], b[2:], rtol=1e-9, atol=1e-12)
    assert len({r.identity_error for r in result}) == 1 and result[0].identity_error < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(5)], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], None) for i in range(5)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and {round(r.explained, 12) for r in line} == {1.0}


def test_uneven_and_huge_vectors(spark):
    rows = [(1, [1.0], None), (2, [1.0, 0.0], None), (3, [2.0, 5.0], None), (4, [], None), (5, [3e38, -3e38], None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3, 4, 5} and {r.n for r in found} == {5}
    assert all(r.deviation is None and math.isfinite(r.whitened) for r in found)
