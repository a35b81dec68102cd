"""Whitening against numpy's eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, id string, n string"


def test_components_match_eigenvectors(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(400, 7)) @ chance.normal(size=(7, 7)) + 1000
    vectors[5] = vectors[6]
    rows = [(i, list(map(float, vector)), "x", "x") for i, vector in enumerate(vectors)]
    odd = [(900, None, "x", "x"), (901, [1.0] * 6 + [None], "x", "x"), (902, [float("nan")] * 7, "x", "x"), (903, [float("inf")] * 7, "x", "x"), (904, [1.0], "x", "x"), (905, [], "x", "x")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), "vec_id", "embedding", 5).toPandas()
    points = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = points - points.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(points))
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :5] / np.sqrt(values[:5])
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert whitened.shape == (400, 5)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values[:5] / values.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    exact = ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(value) for value in found.groupby("vec_id")["deviation"].first()] == exact.tolist()


def test_immense_entries_stay_exact(spark):
    vectors = [[3.0, -4e9], [1.0, 2.0], [1.0, 2.0]]
    rows = whitening.whiten(spark.createDataFrame([(i, vector, "", "") for i, vector in enumerate(vectors)], SCHEMA), "vec_id", "embedding").collect()
    points = [[int(64 * entry) + 1_000_000 for entry in vector] for vector in vectors]
    sums = [sum(column) for column in zip(*points)]
    expected = {i: sum((3 * x - s) ** 2 for x, s in zip(point, sums)) for i, point in enumerate(points)}
    assert {row["vec_id"]: int(row["deviation"]) for row in rows} == expected
    assert {row["component"] for row in rows} == {1}, "all points lie on one line"


@pytest.mark.parametrize("rows", [[], [(1, None, "", "")], [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]])
def test_nothing_to_whiten_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").count() == 0


def test_the_factor_has_the_rank_of_the_matrix():
    chance = np.random.default_rng(1)
    base = chance.normal(size=(9, 4))
    factor = whitening.pivoted_cholesky(base @ base.T)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, base @ base.T)
    columns = whitening.orthogonal_columns(factor)
    products = columns.T @ columns
    assert np.allclose(products, np.diag(products.diagonal()), atol=1e-12 * products.max())
