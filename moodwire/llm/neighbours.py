"""Approximate nearest neighbours with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import hashed_sample, materialize
from moodwire.llm.leaf_search import Spans, search_leaves
from moodwire.llm.search import SHARD_ROWS, exact_top_k, inner_products, matrix, usable


def fitted(vectors: np.ndarray, width: int, norm: float) -> np.ndarray:
    """Vectors with one more component that lifts them all to length ``norm``:
    the largest inner product is then the smallest distance."""
    vectors = np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))
    rest = np.sqrt(np.maximum(0, norm ** 2 - (vectors ** 2).sum(axis=1)))
    return np.column_stack([vectors, rest])


class KMeansTree:
    """Cluster centres, each split again until a leaf holds few sample rows."""

    def __init__(self, sample: np.ndarray, branches: int = 12, leaf_rows: int = 40, seed: int = 7):
        self.centres, self.children, self.leaves = [np.zeros(sample.shape[1])], [[]], []
        rng, todo = np.random.default_rng(seed), [(0, sample)]
        while todo:
            node, rows = todo.pop()
            groups = self.split(rows, branches, rng) if len(rows) > leaf_rows else []
            if len(groups) < 2:
                self.leaves.append(node)
                continue
            for centre, members in groups:
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), members))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)
        self.leaf_number = {node: number for number, node in enumerate(self.leaves)}

    @staticmethod
    def split(rows: np.ndarray, branches: int, rng: np.random.Generator, rounds: int = 8) -> list:
        centres = np.unique(rows[rng.choice(len(rows), min(branches, len(rows)), replace=False)], axis=0)
        for _ in range(rounds):
            nearest = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            centres = np.array([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        nearest = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        return [(centres[k], rows[nearest == k]) for k in np.unique(nearest)]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance to every centre, less the vector's own square."""
        return (self.centres ** 2).sum(axis=1) - 2 * vectors @ self.centres.T

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached by always taking the nearest branch."""
        far, out, todo = self.distances(vectors), np.empty(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not below:
                out[rows] = self.leaf_number[node]
                continue
            nearest = far[np.ix_(rows, below)].argmin(axis=1)
            todo += [(child, rows[nearest == k]) for k, child in enumerate(below) if (nearest == k).any()]
        return out

    def visits(self, far: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order: always open the nearest branch seen
        so far, wherever in the tree it is."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf_number[node]
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))


def enough_visits(orders: list[list[int]], wanted: list[list[int]], recall: float) -> int:
    """Widen the number of leaves visited until the share ``recall`` of the
    true neighbours' leaves (``wanted``, per query) is among them."""
    visits, total = 1, sum(map(len, wanted))
    while visits < max(map(len, orders), default=1):
        found = sum(leaf in seen for order, leaves in zip(orders, wanted)
                    for seen in [set(order[:visits])] for leaf in leaves)
        if found >= recall * total:
            break
        visits += max(1, visits // 8)
    return visits


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96,
                       sample_rows: int = 20_000, calibration_queries: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query ``k`` rows, on average about ``recall`` of them among its
    ``k`` of largest inner product: query_id, rank (from 1), vec_id and the
    exact score.  A query has fewer rows only where no more exist.

    A k-means tree is fitted on at most ``sample_rows`` rows, chosen by a hash
    of their ids, and every row is filed under its leaf.  At most
    ``calibration_queries`` queries are answered exactly over all rows, which
    shows how many leaves a query must visit.  All queries then visit that
    many, in best-bin-first order, and go on while these leaves hold fewer than
    ``k`` rows that may match.  Leaves are searched in shards of bounded size,
    so a vector repeated many times does not end in one task.  Leaves that a
    query does not visit cost it nothing.

    A row never matches a query of its own id, and ties go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no
    part, and null ids neither.  Shorter vectors count as if filled up with
    zeros.  Queries that repeat an id are asked once; repeated rows are
    separate results.  No rows or no queries give no result.
    """
    spark = rows.sparkSession

    def vectors(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()) \
                 .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))

    data = vectors(rows)
    asked = vectors(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = data.agg(F.max(F.size("vector")).alias("width"), F.sqrt(F.max(square)).alias("norm")).first()
    if facts.width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, norm = facts
    tree = KMeansTree(fitted(matrix(hashed_sample(data, "vec_id", sample_rows).toPandas()["vector"]), width, norm))

    def file_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.leaf_of(fitted(matrix(batch["vector"]), width, norm)))

    def query_distances(column: pd.Series) -> np.ndarray:
        lifted = fitted(matrix(column), width, 0.0)  # a query's own extra component is zero
        return tree.distances(lifted)

    index = materialize(data.mapInPandas(file_rows, "vec_id long, vector array<double>, leaf long"), "vector-index")
    trial = hashed_sample(asked, "query_id", calibration_queries).toPandas()
    if trial.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = exact_top_k(data, spark.createDataFrame(
        [(int(i), [float(x) for x in v]) for i, v in zip(trial["query_id"], trial["vector"])],
        "vec_id long, vector array<double>"), k, vector_col="vector")
    leaves = known.join(index.select("vec_id", "leaf").distinct(), "vec_id").groupBy("query_id") \
                  .agg(F.collect_list("leaf").alias("leaves")).toPandas().set_index("query_id")["leaves"]
    visits = enough_visits([list(tree.visits(far)) for far in query_distances(trial["vector"])],
                           [list(leaves.get(i, [])) for i in trial["query_id"]], recall)

    # Rows of a query's own id never match it.  Most ids have one row at most.
    repeated = index.groupBy(F.col("vec_id").alias("query_id")).agg(F.count("*").alias("copies")).where("copies > 1")
    shards = Spans(index, "leaf", SHARD_ROWS)
    held = np.pad(shards.rows, (0, len(tree.leaves) - len(shards.rows)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for copies, far in zip(batch["copies"], query_distances(batch["vector"])):
                chosen, rows_seen = [], 0
                for leaf in tree.visits(far):
                    if len(chosen) >= visits and rows_seen >= k + copies:
                        break
                    chosen.append(leaf)
                    rows_seen += held[leaf]
                out.append(chosen)
            yield batch[["query_id", "vector"]].assign(own=batch["query_id"], home=[leaves[0] for leaves in out], leaves=out)

    routed = materialize(
        asked.join(repeated, "query_id", "left").select("query_id", "vector", F.coalesce("copies", F.lit(1)).alias("copies"))
             .mapInPandas(route, "query_id long, vector array<double>, own long, home long, leaves array<long>"), "routed-queries")
    return search_leaves(index, shards, routed, k, inner_products, "float64")
