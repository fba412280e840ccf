"""Whitened components against numpy's eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import whitening
from tidemark.llm.eigen import leading_eigenpairs


@pytest.mark.parametrize("spectrum", ["flat", "falling", "repeated", "few"])
def test_eigenpairs_reach_double_precision(spectrum):
    random, size = np.random.default_rng(1), 150
    values = {
        "flat": np.sort(1 + 0.1 * random.random(size))[::-1],
        "falling": 1 / np.arange(1, size + 1),
        "repeated": np.r_[np.full(11, 5.0), np.ones(size - 11)],
        "few": np.r_[[3.0, 2.0, 1.0], np.zeros(size - 3)],
    }[spectrum]
    turn = np.linalg.qr(random.normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, size, 8)
    assert np.abs(found - values[:8]).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12


def test_whitened_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(400, 12)) * np.linspace(0.1, 0.5, 12)).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None] * 6, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"), (904, [], "x"), (905, [1.0], "x")]
    rows += [rows[3], (None, rows[4][1], "x"), *odd]
    frame = spark.createDataFrame(rows, "vec_id long, component array<float>, n string").repartition(3)
    fixed = frame.withColumn("component", whitening.fixed_point(F.col("component"), 1024, 100_000))
    found = whitening.whiten(fixed, "vec_id", "component", 8).collect()

    kept = np.array([v for _, v, _ in rows[:402]])
    whole = np.floor(1024 * kept).astype(np.int64) + 100_000
    n = len(whole)
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = centred @ axes / np.sqrt(values)
    deviation = {row: sum(int(d) ** 2 for d in n * x - whole.sum(axis=0)) for row, x in zip([r[0] for r in rows], whole)}
    assert len(found) == 8 * n
    signs: dict[int, float] = {}
    for r in found:
        assert r["n"] == n and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-12
        assert abs(r["explained"] - values[r["component"] - 1] / np.trace(centred.T @ centred / n)) < 1e-12
        if r["vec_id"] is not None:
            own = expected[r["vec_id"], r["component"] - 1]
            signs.setdefault(r["component"], np.sign(own * r["whitened"]))
            assert abs(own * signs[r["component"]] - r["whitened"]) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema), "vec_id", "vector").isEmpty()
    assert whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema), "vec_id", "vector").isEmpty()


def test_entries_beyond_all_range_are_held(spark):
    frame = spark.createDataFrame([(k, [float(10**k), 1.0]) for k in range(30)], "vec_id long, v array<double>")
    fixed = frame.select("vec_id", whitening.fixed_point(F.col("v"), 1024, 0).alias("v"))
    rows = whitening.whiten(fixed, "vec_id", "v").collect()
    assert len(rows) == 30 and any(r["deviation"] is None for r in rows)
