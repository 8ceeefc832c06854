"""Whitened embeddings against an eigendecomposition in memory."""

from __future__ import annotations

import numpy as np
import pytest

from climgrid.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, component string"


def embeddings(spark, vectors):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], 1, "x")
            for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA)


def whitened(vectors, components=16):
    """``vec_id`` to deviation and coordinates, with shares of variance."""
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
         for i, v in vectors}
    distinct = np.unique(list(x.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values[:components] > 1e-14 * values[0]).sum())
    rows = {i: (int(((n * v - sums) ** 2).sum()), (v - sums / n) @ vectors[:, :kept]
                / np.sqrt(values[:kept])) for i, v in x.items()}
    return n, rows, values[:kept] / values.sum()


def tables():
    draw = np.random.default_rng(7)
    wide = draw.normal(size=(400, 20)) * np.linspace(3, 1, 20) + 5
    base = np.round(draw.normal(size=(300, 3)) * 64) / 64
    dependent = np.hstack([base * [1, 2, 3], 2 * base[:, :1], np.ones((300, 1))])
    return {"wide": wide, "dependent": dependent, "few": wide[:4, :6]}


@pytest.mark.parametrize("name", ["wide", "dependent", "few"])
def test_components_equal_the_eigenvectors(spark, name):
    # Repeated vectors count once in the fit; unusable ones are left out.
    vectors = list(enumerate(tables()[name].tolist()))
    vectors += [(1000 + i, v) for i, v in vectors[:2] * 40]
    width = len(vectors[0][1])
    unusable = [(1, None), (2, []), (3, [None] * width), (4, [float("nan")] * width),
                (5, [float("inf")] + [0.0] * (width - 1))]
    df = whitening.whiten(embeddings(spark, vectors + unusable))
    found = df.toPandas()
    n, rows, shares = whitened(vectors)
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert len(found) == len(vectors) * len(shares)
    signs = None
    for vec_id, group in found.drop_duplicates(["vec_id", "component"]).groupby("vec_id"):
        group = group.sort_values("component")
        deviation, expected = rows[vec_id]
        assert group["component"].tolist() == list(range(1, len(shares) + 1))
        assert (group["deviation"] == deviation).all()
        assert np.allclose(group["explained"], shares, rtol=1e-9)
        if signs is None:
            signs = np.sign(group["whitened"].to_numpy() * expected)
        assert np.allclose(group["whitened"] * signs, expected, atol=1e-8)


def test_tables_without_spread_have_no_components(spark):
    assert whitening.whiten(embeddings(spark, [])).count() == 0
    assert whitening.whiten(embeddings(spark, [(1, None)])).count() == 0
    assert whitening.whiten(embeddings(spark, [(i, [1.0, 2.0]) for i in range(3)])).count() == 0


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        whitening.whiten(embeddings(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(2 ** 20, np.array([0]), np.eye(1), np.ones(1))
    assert whitening._deviations(np.array([[1], [2 ** 20]]), model) == [2 ** 40, None]
