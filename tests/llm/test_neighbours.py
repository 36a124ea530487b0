"""Nearest neighbours against comparing all vectors, on vectors drawn for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import neighbours

VECTORS = "vec_id long, embedding array<float>"


def plain_neighbours(rows, top):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float32).astype(float)
    for i, vector in zip(ids, matrix):
        if i % 20 == 0:
            scores = (matrix * vector).sum(1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:top]
            yield int(i), [(int(ids[j]), float(scores[j])) for j in order]


def search(spark, rows, top=20):
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, top).orderBy("query_id", "rank").collect()
    out = {}
    for r in found:
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("stretch", [0, 2])
def test_most_true_neighbours_are_found(spark, monkeypatch, stretch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 50)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 7)
    draw = np.random.default_rng(1)
    matrix = draw.normal(size=(2500, 24)).astype(np.float32)
    # Unit vectors, then vectors whose lengths differ.
    matrix *= np.exp(stretch * draw.random((2500, 1))) / np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1000:1600] = matrix[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    found, hits, all_true = search(spark, rows), 0, 0
    for query, near in plain_neighbours(rows, 20):
        scores = dict(near)
        got = found[query]
        assert len(got) == 20 and query not in dict(got) and got == sorted(got, key=lambda f: (-f[1], f[0]))
        assert all(scores[i] == pytest.approx(s, abs=1e-12) for i, s in got if i in scores)
        hits, all_true = hits + len(set(scores) & set(dict(got))), all_true + len(near)
    assert hits >= 0.9 * all_true


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(20, None), (40, [0.0, 0.0]), (60, [nan, 1.0]), (80, [inf, 1.0]), (100, [None, 1.0]), (None, [1.0, 1.0]), (120, [])]
    assert search(spark, odd) == {} and search(spark, odd[:0]) == {}
    # A shorter vector counts as padded with zeros; a row repeated with its id stays one neighbour per row.
    some = [(0, [1.0, 0.0]), (1, [2.0]), (2, [2.0, 0.0]), (3, [-1.0, 5.0])]
    assert search(spark, odd + some) == {0: [(1, 2.0), (2, 2.0), (3, -1.0)]}
    assert search(spark, odd + some[:1]) == {}
