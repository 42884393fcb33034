"""Exact whitening against NumPy, and its number theory against plain arithmetic."""

import numpy as np
import pytest

from fareline.llm.whitening import _is_prime, characteristic_polynomial, largest_roots, whiten


def test_primes():
    assert [n for n in range(11, 2000, 2) if _is_prime(n)] == [n for n in range(11, 2000, 2) if all(n % d for d in range(3, n, 2))]
    assert _is_prime(2**31 - 1) and not _is_prime(65_521 * 32_749)


def test_polynomial_and_roots(spark):
    # Roots 0, 4, 4 and 9, turned by an integer basis change that keeps the matrix whole.
    turn = np.array([[1, 2, 0, 0], [0, 1, 3, 0], [0, 0, 1, -2], [0, 0, 0, 1]])
    matrix = (turn @ np.diag([4, 0, 9, 4]) @ np.round(np.linalg.inv(turn)).astype(int)).tolist()
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -144, 88, -17, 1]
    assert [float(r) for r in largest_roots(polynomial, 8)] == pytest.approx([9, 4, 4], rel=1e-15)


def check(found, terms, components):
    x = np.array(terms, float)
    apart = x - x.mean(axis=0)
    covariance = apart.T @ apart / len(x)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    got = np.array([r.whitened for r in found])
    expected = apart @ vectors / np.sqrt(values)
    sign = np.sign((got * expected).sum(axis=0))
    assert got * sign == pytest.approx(expected, abs=1e-8)
    assert found[0].explained == pytest.approx((values / np.trace(covariance)).tolist(), rel=1e-9)
    assert found[0].identity_error < 1e-9 and {r.n for r in found} == {len(x)}
    exact = np.array(terms, object)
    assert [int(r.deviation) for r in found] == ((len(x) * exact - exact.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening(spark):
    pick = np.random.Generator(np.random.PCG64(2))
    terms = (pick.normal(size=(400, 12)) @ pick.normal(size=(12, 12)) * 300 + 100_000).astype(int).tolist()
    terms += terms[:3]
    rows = [(i, t, "x") for i, t in enumerate(terms)] + [(900, None, "x"), (901, [1, None], "x")]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>, n string").repartition(3)
    found = whiten(table).orderBy("vec_id")
    assert found.columns == ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
    check(found.collect(), terms, 8)
    large = [[v * 10**6 for v in t] for t in terms]
    check(whiten(spark.createDataFrame(list(enumerate(large)), "vec_id long, terms array<long>"), 3).orderBy("vec_id").collect(), large, 3)


def test_little_variance(spark):
    def whitened(rows):
        return [(r.vec_id, len(r.whitened), r.identity_error) for r in whiten(spark.createDataFrame(rows, "vec_id long, terms array<long>")).orderBy("vec_id").collect()]

    assert whitened([(1, [5, 6])]) == [(1, 0, 0.0)]
    assert whitened([(1, []), (2, [])]) == [(1, 0, 0.0), (2, 0, 0.0)]
    assert whitened([(1, None)]) == []
    assert [r[:2] for r in whitened([(None, [1, 1]), (2, [3]), (3, [5, 1])])] == [(None, 2), (2, 2), (3, 2)]
    # Two components of exactly the same variance.
    square = whiten(spark.createDataFrame([([1, 1, 7],), ([1, -1, 7],), ([-1, 1, 7],), ([-1, -1, 7],)], "terms array<long>")).collect()
    assert square[0].explained == [0.5, 0.5] and square[0].identity_error < 1e-12
