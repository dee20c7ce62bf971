"""Whitened embeddings against a direct eigendecomposition, on small made-up vectors."""

import numpy as np
import pytest

from cirrus.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _run(spark, rows, tmp_path, limit=16):
    vectors = whitening.quantize(spark.createDataFrame(rows, SCHEMA))
    return whitening.whiten(vectors, str(tmp_path / "whitening"), limit).collect()


def test_components_equal_a_direct_decomposition(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(60, 5)) * [4, 2, 1, 0.5, 0.25] + 7).astype(np.float32)
    x = np.concatenate([x, x[:7]])  # repeated vectors enter the fit once but are all returned
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)] + [(90, None, None), (91, [1.0, None, 1.0, 1.0, 1.0], None), (92, [float("nan")] * 5, None)]
    found = _run(spark, rows, tmp_path, 3)
    y = np.floor(64 * x.astype(np.float64)).astype(np.int64)
    fit = np.unique(y, axis=0)
    centred = fit - fit.mean(axis=0)
    value, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    value, axes = value[::-1], axes[:, ::-1]
    want = (y - fit.mean(axis=0)) @ axes[:, :3] / np.sqrt(value[:3])
    got = np.zeros((len(x), 3))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(fit)
        assert r["deviation"] == int(((len(fit) * y[r["vec_id"]] - fit.sum(axis=0)) ** 2).sum())
        assert r["explained"] == pytest.approx(value[r["component"] - 1] / value.sum(), rel=1e-12)
        assert r["identity_error"] < 1e-12
    assert len(found) == 3 * len(x)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-10)


def test_equal_eigenvalues_give_directions_at_right_angles(spark, tmp_path):
    cross = [(i, v, None) for i, v in enumerate([[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]])]
    found = _run(spark, cross, tmp_path)
    assert {r["component"] for r in found} == {1, 2}  # the third dimension has no variance
    assert all(r["explained"] == 0.5 and r["identity_error"] < 1e-12 for r in found)


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0], None), (2, [2.0, 3.0], None)], [(1, None, None)], [(1, [], None)]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    assert _run(spark, rows, tmp_path) == []


def test_polynomial_is_exact_and_counts_roots(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object) * 10**12
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [-9 * 10**36, 15 * 10**24, -7 * 10**12, 1]  # roots 1, 3 and 3 times 10^12
    assert [whitening.roots_above(polynomial, x * 10**12) for x in (0, 1, 2, 3)] == [3, 2, 2, 0]
    assert whitening.largest_root(polynomial, 2, 8 * 10**12) == 3 * 10**12 << whitening.ROOT_BITS
