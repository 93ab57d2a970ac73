"""Whitening and hard negatives against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import hard_negatives, queries, whitening


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for rows, inner, columns in [(33, 65, 129), (64, 64, 64), (1, 70, 50), (0, 64, 40), (37, 40, 0)]:
        a = rng.integers(-(2**27), 2**27, (rows, inner))
        b = rng.integers(-(2**27), 2**27, (inner, columns))
        assert np.array_equal(hard_negatives.strassen(a, b), a @ b)


def plain_negatives(rows, anchors, share=(80, 100), k=5):
    """Sort all rows for every anchor and positive."""
    score = lambda a, b: int(np.dot(rows[a][1], rows[b][1]))
    out = []
    for a in anchors:
        best = sorted((-score(a, i), i) for i in rows if i != a and rows[i][0] == rows[a][0])[:k]
        for least, p in best:
            near = [(-score(a, i), i) for i in rows if rows[i][0] != rows[a][0]]
            near = sorted((s, i) for s, i in near if share[0] * -least <= 100 * -s <= share[1] * -least)[:k]
            out += [(a, p, rank, i, -least, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_full_sorting(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 5)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 30)
    monkeypatch.setattr(hard_negatives, "TILE", 2)
    rng = np.random.default_rng(2)
    # Few distinct values, so that many scores tie.
    rows = {i: (int(rng.integers(3)), rng.integers(-2, 4, 20).tolist()) for i in range(200)}
    odd = [(300, None, [1] * 20), (310, 1, None), (None, 1, [1] * 20), (320, 1, [None] * 20), (10, *rows[10])]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "id long, label int, weights array<bigint>")
    found = hard_negatives.mine(table, F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, range(0, 200, 10))
    assert hard_negatives.mine(table.where("false"), F.col("id") % 10 == 0).isEmpty()
    assert hard_negatives.mine(table, F.col("id") < 0).isEmpty()


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 2, 1, 0.5] + [0.1] * 20, [3.0] * 12, [2, 1, 1, 1, 1, 1, 0, 0, 0], [5.0], [1, 0]])
def test_components_equal_a_full_decomposition(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.strongest_components(matrix, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_pivots_count_eigenvalues():
    matrix = np.random.default_rng(5).normal(size=(30, 30))
    matrix += matrix.T
    every = np.linalg.eigvalsh(matrix)
    parts = whitening.tridiagonal(matrix)
    for shift in np.linspace(-15, 15, 50):
        assert whitening.count_above(*parts, shift) == (every > shift).sum()


def test_whitening_over_distinct_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 10)) * np.arange(1, 11) / 10).astype(np.float32)
    # One vector fills a third of the table.
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(150)]
    rows += [(2000, None), (2001, [float("nan")] * 10), (2002, [None] * 10)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    x = np.floor(vectors.astype(float) * 256)
    centred = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / 300)
    for component in range(1, 5):
        own = found[found.component == component].set_index("vec_id")
        expected = centred @ parts[:, -component] / np.sqrt(values[-component])
        got = own.loc[range(300), "whitened"].to_numpy()
        assert np.allclose(got, expected * np.sign(got[0] * expected[0]), atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum())
        assert own.loc[1001, "whitened"] == own.loc[0, "whitened"]
    assert len(found) == 450 * 4 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    exact = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    assert found[found.component == 1].set_index("vec_id").loc[range(300), "deviation"].tolist() == exact


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, weights array<bigint>")
    for table, n in ((rows, 1), (rows.where("false"), 0)):
        model = whitening.fit(table, 4)
        assert model.n == n and not len(model.values)
        assert [r.whitened for r in whitening.with_whitened(table, model).collect()] == [[]] * table.count()
