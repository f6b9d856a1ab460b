"""Hard negatives against brute force.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm import leaf_search
from moodwire.llm.negatives import HyperplaneTree, distances, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchor_ids, k=5):
    usable = [(i, np.floor(256 * np.array(v + [0.0] * (6 - len(v)), dtype=np.float32).astype(float)), l) for i, v, l in rows
              if i is not None and l is not None and v is not None and None not in v and np.isfinite(v).all()]
    best = lambda found: sorted(found, key=lambda r: (-r[1], r[0]))[:k]
    out = []
    for anchor in sorted(set(anchor_ids)):
        _, vector, label = min(((i, v, l) for i, v, l in usable if i == anchor), key=lambda r: (list(r[1]), r[2]))
        scores = [(i, int(v @ vector), l) for i, v, l in usable if i != anchor]
        for positive, score, _ in dict.fromkeys(best([s for s in scores if s[2] == label])):
            fits = [s for s in scores if s[2] != label and 80 * score <= 100 * s[1] <= 100 * score]
            out += [(anchor, positive, n, i, score, s) for n, (i, s, _) in enumerate(best(fits), 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 6))
    rows = [(n, [float(x) for x in centres[n % 30] + rng.normal(scale=0.1 + n % 3, size=6)], int(rng.integers(4)))
            for n in range(1500)]
    rows += [(2000 + n, [1.0] * 6, n % 2) for n in range(400)]  # many copies of one vector
    rows += [(3000, None, 1), (3001, [1.0, None], 1), (3002, [float("nan")] * 6, 2), (3003, [1.0] * 6, None),
             (None, [1.0] * 6, 1), (3004, [0.0] * 6, 1), (3005, [2.0, 1.0], 0), (3006, [float("inf")] * 6, 0)]
    table = spark.createDataFrame([(*row, "x") for row in rows], ROWS).repartition(6)
    ids = [row[0] for row in rows if row[0] is not None and row[0] % 50 == 0 and row[0] != 3000]
    asked = table.where(F.col("vec_id") % 50 == 0)
    expected = brute_force(rows, ids)
    assert len(expected) > 500
    assert sorted(map(tuple, hard_negatives(table, asked.union(asked)).collect())) == expected
    # The same with a tree fitted on few rows.
    assert sorted(map(tuple, hard_negatives(table, asked, sample_rows=200).collect())) == expected


def test_tree_leaves_out_only_what_cannot_match():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(40, 5))[rng.integers(40, size=4000)] * 10 + rng.normal(scale=0.2, size=(4000, 5))
    tree = HyperplaneTree(rows[:1000])
    found = tree.ranges(rows)
    tree.low[found["node"], found["place"]], tree.high[found["node"], found["place"]] = found["low"], found["high"]
    queries, near, far = rows[:50], np.full(50, 5.0), np.full(50, 9.0)
    visited, leaf, gap = tree.visited(queries, near - 1e-6, far + 1e-6), tree.leaf_of(rows), distances(queries, rows)
    within = (gap >= near[:, None]) & (gap <= far[:, None])
    assert all(visited[query, leaf[row]] for query, row in zip(*np.nonzero(within)))
    assert visited.mean() < 0.5


@pytest.mark.parametrize("share", [0.0, 0.01, 1.0])
def test_best_scores_of_each_row(share, monkeypatch):
    rng = np.random.default_rng(5)
    scores = np.where(rng.random((30, 2000)) < share, rng.integers(50, size=(30, 2000)), -np.inf)
    ids, partition, cut = rng.permutation(2000), np.partition, []
    monkeypatch.setattr(leaf_search.np, "partition", lambda *args, **axis: cut.append(1) or partition(*args, **axis))
    row, column = leaf_search.best_of_rows(scores, ids, 5)
    expected = [(i, j) for i, line in enumerate(scores)
                for j in sorted(np.flatnonzero(line > -np.inf), key=lambda j: (-line[j], ids[j]))[:5]]
    assert list(zip(row, column)) == expected
    assert len(cut) == (share == 1)  # a few scores are found without ordering all


def test_no_rows_or_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 0, "x"), (2, [1.0], 0, "x"), (3, [1.0], 1, "x")], ROWS)
    assert hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
    assert sorted(map(tuple, hard_negatives(table, table.where("vec_id = 1")).collect())) == [(1, 2, 1, 3, 65536, 65536)]
