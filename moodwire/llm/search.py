"""Exact top-k search by inner product, in tiles of queries and rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_QUERIES = 1024
SHARD_ROWS = 8192
FAN_IN = 16


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    inf = float("inf")
    return F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (x == inf) | (x == -inf))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.array(list(vectors), dtype=np.float64).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T


def integer_products(scale: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Inner products of floor(scale * x), exact: in doubles while every sum
    fits their 53 bits, else in Python's integers."""
    def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = np.floor(scale * a), np.floor(scale * b)
        if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2 ** 53:
            return a @ b.T
        whole = np.vectorize(int, otypes=[object])
        return whole(a) @ whole(b).T
    return products


def tile_top_k(k: int, products: Callable, kind: str) -> Callable:
    """For one tile of queries and one shard of rows: each query's best k."""
    def best(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "shard": []}).astype(
                {"query_id": "int64", "vec_id": "int64", "score": kind, "shard": "int64"})
        rows = rows.sort_values("vec_id", kind="stable")  # the first maximum has the smallest id
        ids, asked = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        scores = products(*same_width(matrix(queries["vector"]), matrix(rows["vector"])))
        scores[asked[:, None] == ids[None, :]] = -np.inf
        at, found = np.arange(len(asked)), []
        for _ in range(min(k, len(ids))):
            top = scores.argmax(axis=1)
            value = scores[at, top]
            real = value != -np.inf
            found.append(pd.DataFrame({"query_id": asked[real], "vec_id": ids[top[real]],
                                       "score": value[real].astype(kind)}))
            scores[at, top] = -np.inf
        return pd.concat(found).assign(shard=int(key[1]))
    return best


def merge_top_lists(lists: DataFrame, k: int, shards: int) -> DataFrame:
    """Merge per-shard lists into one per query, ``FAN_IN`` lists at a time,
    so no task ever holds more than that many lists of a query."""
    order = [F.desc("score"), F.asc("vec_id")]
    while True:
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        shards = -(-shards // FAN_IN)
        ranked = Window.partitionBy("query_id", "shard").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int, scale: int | None = None,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows of largest inner product: query_id, rank (from
    1), vec_id, score; ties go to the smaller id.

    With ``scale``, each component x counts as floor(scale * x) and scores are
    whole numbers; a score beyond 64 bits raises an error.  A row never
    matches a query of its own id.  Vectors that are null or hold null or
    non-finite components take no part, and null ids neither; shorter vectors
    count as if filled up with zeros.  Repeated rows are separate results.
    Queries that repeat an id are asked once.  Other columns are ignored, and
    no rows or no queries give no result.

    Rows are dealt over shards and queries over tiles of bounded size.  Each
    pair of a tile and a shard is one matrix product.
    """
    def vectors(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))

    asked = vectors(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    data = vectors(rows)
    shards = max(1, -(-data.count() // SHARD_ROWS))
    tiles = max(1, -(-asked.count() // TILE_QUERIES))
    deal = lambda key, n: F.pmod(F.xxhash64(key, F.lit(7)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("tile", deal("query_id", tiles)).withColumn("shard", every(shards))
    # Copies of one id are dealt by their whole row number, not by the id.
    right = data.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards))) \
                .withColumn("tile", every(tiles))
    kind, products = ("double", inner_products) if scale is None else ("long", integer_products(scale))
    lists = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard")).applyInPandas(
        tile_top_k(k, products, "float64" if scale is None else "int64"),
        f"query_id long, vec_id long, score {kind}, shard long")
    return merge_top_lists(lists, k, shards)
