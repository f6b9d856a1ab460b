"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from moodwire.llm.neighbours import nearest_neighbours
from moodwire.llm.search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    some = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 8))).astype(np.float32)
    some[100:400] = some[0]  # one vector repeated many times
    return some


def best(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query]
    return [(int(i), float(scores[i])) for i in order[:k]]


def frame(spark, vectors):
    odd = [(-1, None, ""), (-2, [1.0, None], ""), (-3, [float("nan")] * 8, ""), (-4, [float("inf")] * 8, ""), (None, [9.0] * 8, "")]
    return spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_exact_search(spark, vectors):
    rows = frame(spark, vectors)
    found = exact_top_k(rows, rows.where("vec_id % 100 = 0"), k=5, scale=256).collect()
    whole = np.floor(256 * vectors.astype(np.float64))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert got == {(q, n): pair for q in range(0, 3000, 100) for n, pair in enumerate(best(whole, q, 5), 1)}


def test_tree_search_finds_most_neighbours(spark, vectors):
    rows = frame(spark, vectors).union(spark.createDataFrame([(-5, [0.0] * 8, "")], SCHEMA))
    found = nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), k=10, sample_rows=1000, calibration_queries=30).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 50):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r.score - exact[r.vec_id] @ exact[query]) < 1e-9 and r.vec_id >= 0 for r in mine)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & {i for i, _ in best(exact, query, 10)})
    assert hits >= 0.9 * 600


def test_queries_in_sparse_regions_get_all_their_rows(spark):
    rng = np.random.default_rng(5)
    # Small tight clusters beside one vector repeated a thousand times: one leaf
    # holds all neighbours of most queries, but too few rows for the others.
    centres = np.repeat(5 * rng.normal(size=(60, 8)), 8, axis=0)
    some = np.concatenate([np.tile(5 * rng.normal(size=8), (1000, 1)), centres + 0.01 * rng.normal(size=centres.shape)])
    ids = [*range(len(some) - 30), *[len(some) - 1] * 30]  # the last id has 30 rows, which never match it
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in zip(ids, some)], SCHEMA)
    asked = rows.where("vec_id % 10 = 0 or vec_id >= 1000")
    found = nearest_neighbours(rows, asked, k=20, recall=0.5)
    counts = {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == {r.vec_id: 20 for r in asked.select("vec_id").distinct().collect()}


def test_fewer_rows_than_wanted_and_none(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [2.0, 2.0], ""), (2, [2.0, 2.0], "")], SCHEMA)
    for found in (exact_top_k(rows, rows.limit(1), k=5), nearest_neighbours(rows, rows.where("vec_id = 0"), k=5)):
        assert [(r["rank"], r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 1, 6.0), (2, 2, 6.0)]
    none = rows.limit(0)
    assert exact_top_k(none, rows, k=5).collect() == nearest_neighbours(none, rows, k=5).collect() == []
    assert exact_top_k(rows, none, k=5).collect() == nearest_neighbours(rows, none, k=5).collect() == []
