"""Whitening against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cobuy.llm.embedding_whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def expected(vectors, components):
    fit = np.unique(vectors, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    deviation = ((n * vectors - sums) ** 2).sum(1)
    return n, deviation, (vectors - sums / n) @ directions / np.sqrt(values), values / fit.var(0).sum()


def test_equals_direct_solution_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.standard_normal((300, 12)) * np.linspace(2, 0.5, 12))
    vectors[:100] = vectors[0]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    rows += [(900, None, 7), (901, [None] + [0.0] * 11, 7), (902, [float("nan")] * 12, 7), (903, [float("inf")] * 12, 7), (904, [1.0], 7), (905, [], 7)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    n, deviation, whitened, explained = expected(np.floor(vectors.astype(float) * 256).astype(int), 4)
    assert sorted(set(found.vec_id)) == list(range(300)) and set(found.n) == {n} == {201}
    for k in range(4):
        part = found[found.component == k + 1].sort_values("vec_id")
        assert part.deviation.tolist() == deviation.tolist()
        sign = np.sign(part.whitened.to_numpy() @ whitened[:, k])
        assert np.abs(part.whitened.to_numpy() * sign - whitened[:, k]).max() < 1e-10
        assert part.explained.to_numpy() == pytest.approx(explained[k], rel=1e-10)
    assert found.identity_error.max() < 1e-10


def test_few_or_no_components(spark):
    line = [(1, [1.0, 1.0], 0), (2, [2.0, 2.0], 0), (None, [3.0, 3.0], 0)]
    found = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert sorted((r.component, round(abs(r.whitened), 6)) for r in found) == [(1, 0.0), (1, 1.224745), (1, 1.224745)]
    for rows in ([], line[:1] * 2, [(1, None, 0)], [(1, [], 0)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [float(v), 3.4e38 * (i == 3)], 0) for i, v in enumerate([1, 2, 3, 4])]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {0, 1, 2, 3} and found[3] is None


@pytest.mark.parametrize("spread", ["flat", "steep", "repeated"])
def test_eigenpairs_of_many_dimensions_reach_double_precision(spread):
    size = 400
    values = {"flat": np.linspace(2, 1, size), "steep": 0.9 ** np.arange(size), "repeated": np.repeat([5.0, 1.0], [6, size - 6])}[spread]
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]
    matrix = (basis * values) @ basis.T
    passes = []
    found, vectors = leading_eigenpairs(lambda q: (passes.append(1), matrix @ q)[1], size, 4)
    assert found == pytest.approx(values[:4], rel=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12 * values[0]
    assert vectors.T @ vectors == pytest.approx(np.eye(4), abs=1e-12)
    assert len(passes) < 150
