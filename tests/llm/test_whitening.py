"""Whitening against NumPy, exact whole numbers against Python's, and odd rows."""

from __future__ import annotations

import math

import numpy as np

from retailscope.llm import whitening

ROWS = "vec_id long, embedding array<float>, x string"


def check(found: list, rows: list[tuple[int, list[float]]], components: int) -> None:
    """``found`` equals a plain computation on the usable ``rows``."""
    grid = {i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for i, v in rows}
    fitted = sorted(set(grid.values()))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in fitted])
    covariance = centred.T @ centred / n
    variance, vectors = np.linalg.eigh(covariance)
    assert len(found) == len(rows) * components
    for r in found:
        vector = np.array([(n * x - s) / n for x, s in zip(grid[r.vec_id], sums)])
        want = vector @ vectors[:, -r.component] / math.sqrt(variance[-r.component])
        assert math.isclose(abs(r.whitened), abs(want), rel_tol=1e-7, abs_tol=1e-7)
        assert r.n == n and int(r.deviation) == sum((n * x - s) ** 2 for x, s in zip(grid[r.vec_id], sums))
        assert math.isclose(r.explained, variance[-r.component] / variance.sum(), rel_tol=1e-6)
        assert r.identity_error < 1e-6


def test_matches_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, [3, 2, 1, 0.5, 0.1]).tolist()) for i in range(100)]
    rows += [(100 + i, rows[0][1]) for i in range(60)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, []),
           (905, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], ROWS)
    check(whitening.whiten(spark, table).collect(), rows, 5)
    check(whitening.whiten(spark, table, 2).collect(), rows, 2)


def test_repeated_and_null_ids(spark):
    rows = [(None, [0.0, 1.0], ""), (None, [0.0, 1.0], ""), (1, [1.0, 0.0], ""), (1, [3.0, 3.0], "")]
    found = whitening.whiten(spark, spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1"] * 4 + ["None"] * 4 and found[0].n == 3


def test_without_variance(spark):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        found = whitening.whiten(spark, spark.createDataFrame(rows, ROWS))
        assert found.columns[:3] == ["vec_id", "component", "n"] and found.count() == 0


def test_whole_table(spark, sf01):
    found = whitening.whitened_embeddings(spark, sf01)
    assert dict(found.dtypes)["deviation"] == "bigint" and found.first().identity_error < 1e-4
