"""Top matches against a full comparison, with ties, repeated vectors and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hexpulse.llm import vector_search


def test_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 200)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = random.Random(9)
    centres = [[rng.randrange(-300, 300) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.randrange(-9, 9) for c in rng.choice(centres)]) for i in range(900)]
    rows += [(i, centres[0]) for i in range(900, 1100)] + [(1100, [10 ** 8] * 6), (1110, [0] * 6)]
    odd = [(2000, None), (2010, [1, None, 3, 4, 5, 6]), (None, centres[0])]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], "vec_id long, vector array<long>, pivot int, part int")
    found = {}
    for r in vector_search.top_matches(df, F.col("vec_id") % 10 == 0, 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for i, v in rows:
        if i % 10 == 0:
            assert found.pop(i) == sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i)[:5]
    assert not found


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1, 2]), (3, [2, 2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_matches(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 3, 6)]
    assert vector_search.top_matches(df.limit(0), F.lit(True), 5).collect() == []
    assert vector_search.top_matches(df.limit(1), F.lit(True), 5).collect() == []


def test_rows_that_share_a_vec_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rng = random.Random(4)
    rows = [(i, [c + rng.randrange(-9, 9) for _ in range(4)]) for c in (-300, 20, 300) for i in range(100)]
    rows += [r for r in rows if r[0] == 10] * 2
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in vector_search.top_matches(df, F.col("vec_id") % 10 == 0, 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for i in range(0, 100, 10):
        asked = [v for j, v in rows if j == i]
        best = [(-max(sum(a * b for a, b in zip(v, w)) for v in asked), j) for j, w in rows if j != i]
        assert found.pop(i) == sorted(best)[:5]
    assert not found


def test_shorter_vectors_count_as_ending_with_zeros(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, []), (2, [3]), (3, [-1, -1, 9])], "vec_id long, vector array<long>")
    found = vector_search.top_matches(df, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 3), (1, 0), (3, -3)]


def test_few_comparisons_between_clusters(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-3000, 3000, (60, 8))
    points = (centres[rng.integers(0, 60, 4000)] + rng.integers(-20, 20, (4000, 8)))
    data, queries = (vector_search.CoverTree(np.arange(len(p)), p) for p in (points, points[::50]))
    assert sorted(data.ids) == list(range(4000))
    compared, compare = [], vector_search._Best._compare
    monkeypatch.setattr(vector_search._Best, "_compare", lambda self, d, rows, d0, d1: (
        compared.append(len(rows) * (d1 - d0)), compare(self, d, rows, d0, d1)))
    best = vector_search._Best(queries, 5, np.full(len(queries.ids), vector_search.LOWEST))
    best.search(data)
    exact = np.sort(np.where(queries.ids[:, None] == np.arange(4000), vector_search.LOWEST, queries.points @ points.T), axis=1)[:, :-6:-1]
    assert (np.array(best.scores) == exact).all()
    assert sum(compared) < 0.2 * len(queries.ids) * 4000, sum(compared) / len(queries.ids) / 4000
