"""Whitening against a plain computation with Python's exact fractions. All vectors here are made up for the tests."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np

from tripmart.llm import embedding_whitening, jobs

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def _vectors(n: int, width: int) -> list:
    draw = random.Random(5)
    base = [[draw.gauss(0, 0.3) for _ in range(width)] for _ in range(3)]
    return [[sum(draw.gauss(0, 1) * b[d] for b in base) + draw.gauss(0, 0.1 + d / 50) for d in range(width)] for _ in range(n)]


def test_exact_products_match_python_integers():
    draw = random.Random(1)
    for spread in (0, 3, 10**6, 2**50):
        x = np.array([[draw.randint(-spread, spread) for _ in range(5)] for _ in range(130)], np.int64)
        sums, crossed = embedding_whitening.products(x)
        rows = [[int(v) for v in r] for r in x]
        assert list(sums) == [sum(r[i] for r in rows) for i in range(5)]
        assert crossed.tolist() == [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]


def test_whitened_embeddings_match_a_plain_computation(spark, scratch):
    width = 20
    given = _vectors(300, width)
    given += given[:40] + [[*given[0][:-1], None], [*given[0][:-1], float("nan")], [*given[0][:-1], float("inf")], None, [], [1.0, 2.0]]
    rows = [(i if i else None, v, "clash") for i, v in enumerate(given)] + [(7, given[7], "again")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    out = jobs.whitened_embeddings(spark, scratch).collect()

    stored = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{scratch}/embeddings.parquet").collect()}
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in stored[i if i else None]) for i in range(340)}
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(v[d] for v in fit) for d in range(width)]
    covariance = np.array([[float(Fraction(sum(v[i] * v[j] for v in fit), n) - Fraction(sums[i] * sums[j], n * n)) for j in range(width)] for i in range(width)])
    values, axes = np.linalg.eigh(covariance)
    assert len(out) == 341 * 16 and {r["n"] for r in out} == {n}
    signs = {}
    for r in out:
        v, k = x[r["vec_id"] or 0], r["component"]
        assert r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(v, sums))
        want = sum(float(Fraction(n * a - s, n)) * u for a, s, u in zip(v, sums, axes[:, -k])) / math.sqrt(values[-k])
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-9
        if abs(want) > 1e-6:
            assert signs.setdefault(k, r["whitened"] * want > 0) == (r["whitened"] * want > 0)
        assert abs(r["explained"] / (values[-k] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9


def test_few_equal_or_no_vectors_have_no_components(spark):
    for vectors in ([], [(1, None, "")], [(1, [0.5, 0.25], ""), (2, [0.5, 0.25], "")]):
        given = spark.createDataFrame(vectors, SCHEMA)
        model = embedding_whitening.fit(given)
        assert model.directions.shape[1] == 0
        rows = embedding_whitening.whiten(given, model).collect()
        assert [(list(r["whitened"]), r["deviation"]) for r in rows] == [([], 0)] * (2 if len(vectors) == 2 else 0)


def test_huge_entries_keep_their_rows(spark):
    given = spark.createDataFrame([(i, [3e38 if i == 0 else float(i), float(i % 3)], "") for i in range(9)], SCHEMA)
    rows = embedding_whitening.whiten(given, embedding_whitening.fit(given)).collect()
    assert len(rows) == 9 and all(math.isfinite(w) for r in rows for w in r["whitened"]) and all(r["deviation"] is None for r in rows)
