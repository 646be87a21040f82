"""Whitening and hard negatives against dense brute force on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotag_analytics.llm import negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string"
ODD = [(900, None, 1, "x"), (901, [float("nan")] * 6, 1, "x"), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (903, [], 1, "x")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.4, 0.2]).astype(np.float32)
    rows[200:280] = rows[3]
    return rows


@pytest.mark.parametrize("values", [[9.0, 5.0, 5.0, 5.0, 5.0, 1.0, 0.0], [2.0, 1.0], [0.0] * 5, [1e6, *(1 + 1e-4 * k for k in range(90))]])
def test_components_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found, axes = whitening.leading_components(lambda block: matrix @ block, len(values))
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=0, atol=1e-13 * max(values) + 1e-300)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)
    assert np.linalg.norm(matrix @ axes - axes * found) <= 1e-13 * max(values)


def test_whitened_rows_match_a_dense_decomposition(spark, vectors):
    rows = [(k, v.tolist(), 0, "x") for k, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows + rows[:1] + ODD, SCHEMA)).orderBy("vec_id", "component").collect()
    whole = np.floor(vectors.astype(float) * 256)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = (whole - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == 4 * 301 and {r["n"] for r in found} == {len(fit)}
    # The first vector is there twice; the signs of whole components are open.
    got, white = np.array([r["whitened"] for r in found[8:]]).reshape(-1, 4), white[1:]
    assert np.allclose(got * np.sign(got[0]), white * np.sign(white[0]), atol=1e-9)
    assert found[4]["deviation"] == int(((len(fit) * whole[0] - fit.sum(axis=0)) ** 2).sum())
    assert math.isclose(found[0]["explained"], values[0] / np.trace(np.cov(fit.T, bias=True)), rel_tol=1e-9)
    assert found[0]["identity_error"] < 1e-9


def test_nothing_to_whiten(spark):
    same = [(k, [1.0, 2.0], 0, "x") for k in range(5)]
    for rows in ([], ODD[:1], same):
        table = spark.createDataFrame(rows, SCHEMA)
        result = whitening.whiten(table)
        assert result.count() == 0
    filled = whitening.whiten(spark.createDataFrame([*same, (9, [0.0, 5.0], 0, "x"), (10, [1.0], 0, "x")], SCHEMA))
    assert filled.dtypes == result.dtypes
    assert filled.agg(F.countDistinct("vec_id"), F.max("component")).first() == (6, 1)


def test_huge_numbers_have_no_exact_deviation(spark):
    rows = [(k, [1e18 * k, 1.0], 0, "x") for k in range(3)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found and all(r["deviation"] is None or r["deviation"] >= 0 for r in found)


def _brute(ids, labels, vectors, anchors):
    whole, rows = np.floor(vectors.astype(float) * 256).astype(int), []
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:5]:
            hard = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            rows += [(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(hard[:3])]
    return sorted(rows)


def test_hard_negatives_match_brute_force(spark, vectors, monkeypatch):
    labels = np.random.default_rng(5).integers(0, 4, 300)
    labels[0] = 9
    rows = [(k, v.tolist(), int(labels[k]), "x") for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:40] + ODD + [(904, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x")], SCHEMA)
    expected = _brute(np.arange(300), labels, vectors, range(0, 300, 10))
    assert len(expected) > 100
    for anchors, held in ((negatives.TILE_ANCHORS, negatives.TILE_ROWS), (7, 40)):
        monkeypatch.setattr(negatives, "TILE_ANCHORS", anchors)
        monkeypatch.setattr(negatives, "TILE_ROWS", held)
        found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_beyond_exact_doubles():
    one = np.array([[2**40 + 1, 3]])
    assert negatives._products(one, np.array([[2**20 + 1, 1]])).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3]]
