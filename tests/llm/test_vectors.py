"""Whitened embeddings against numpy and exact sums."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from keyloom.llm import embedding_whitening as whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, id int"


def table(spark, vectors: list):
    return spark.createDataFrame([(k if k % 7 else None, v, "clash", k) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def clustered(n: int, size: int) -> list[list[float]]:
    pick = np.random.default_rng(4)
    return (pick.normal(size=(n, size)) * np.linspace(2, 0.2, size) + pick.integers(0, 3, (n, 1))).astype(np.float32).tolist()


def check(found: list, vectors: list, most: int) -> None:
    """All columns against their definitions, the components by what they do."""
    whole = [v for v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    size = max(map(len, whole))
    x = [tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in [*v, *[0] * (size - len(v))]) for v in whole]
    fit = np.array(sorted(set(x)), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    deviations = sorted(int(((n * np.array(row, dtype=object) - sums) ** 2).sum()) for row in x)
    covariance = np.cov((fit - 1_000_000).astype(float).T, bias=True).reshape(size, size)
    values = np.linalg.eigvalsh(covariance)[::-1]
    count = min(most, int((values > 1e-9 * values[0]).sum()))
    rows = defaultdict(list)
    for r in found:
        rows[r.component].append(r)
    assert sorted(rows) == list(range(1, count + 1))
    for k, own in rows.items():
        assert sorted(r.deviation for r in own) == deviations
        assert {r.n for r in own} == {n}
        assert own[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)
        assert own[0].identity_error < 1e-9
    by_row = defaultdict(dict)
    for r in found:
        by_row[r.vec].setdefault(r.component, r.whitened)
    distinct = {tuple(round(w, 9) for _, w in sorted(each.items())) for each in by_row.values()}
    assert np.cov(np.array(sorted(distinct)).T, bias=True).reshape(count, count) == pytest.approx(np.eye(count), abs=1e-6)


def run(spark, vectors: list, components: int = 16) -> list:
    df = table(spark, vectors).drop("vec_id").withColumnRenamed("id", "vec")
    return whitening.whiten(df, id_col="vec", components=components).withColumnRenamed("id", "vec").collect()


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = clustered(300, 12)
    odd = [None, [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] + [0.0] * 11]
    check(run(spark, vectors + vectors[:40] + odd, 5), vectors + vectors[:40] + odd, 5)


def test_equal_variances_and_few_vectors(spark):
    cross = [[s * 3.0 if k == j else 0.0 for j in range(6)] for k in range(6) for s in (1, -1)]  # every direction varies alike
    check(run(spark, cross), cross, 16)
    few = clustered(4, 9)
    check(run(spark, few), few, 16)


def test_short_and_very_large_vectors(spark):
    vectors = [[1.0, 2.0], [3.0], [], [0.5, -7.0], [2.0, 2.0]]
    check(run(spark, vectors), vectors, 16)
    assert {r.deviation for r in run(spark, [[1e30, 0.0], [0.0, 1.0], [5.0, 1e-30]])} == {None}


def test_tables_without_variance_give_no_rows(spark):
    assert run(spark, [[1.0, 2.0]] * 5) == run(spark, []) == run(spark, [None]) == []


def test_rows_without_an_id_are_kept(spark):
    found = whitening.whiten(table(spark, clustered(20, 3)), components=1).collect()
    assert sum(r.id is None for r in found) == 3 and len(found) == 20


def test_polynomial_and_roots_are_exact():
    matrix = [[2, 1, 0], [1, 2, 0], [0, 0, 3]]  # eigenvalues 1, 3, 3
    polynomial = whitening.characteristic_polynomial(matrix)
    assert polynomial == [-9, 15, -7, 1]
    assert [whitening.roots_above(polynomial, k) for k in (0, 1, 2, 3)] == [3, 2, 2, 0]
    assert [float(r) for r in whitening.largest_roots(polynomial, 9, 7)] == pytest.approx([3, 3, 1], rel=1e-15)
