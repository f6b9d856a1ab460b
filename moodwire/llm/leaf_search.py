"""Search the leaves of a tree that each query has chosen, and no others."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import materialize
from moodwire.llm.search import TILE_QUERIES, matrix, merge_top_lists, same_width
from moodwire.operators.joins import join_spread


class Spans:
    """Deals rows over numbered parts of about ``size`` rows.  Rows of one leaf
    stand together: small leaves share a part and full ones span several."""

    def __init__(self, rows: DataFrame, leaf: str, size: int):
        full = rows.groupBy(F.col(leaf).alias("leaf")).count().toPandas().sort_values("leaf", ignore_index=True)
        end, leaves = full["count"].cumsum(), int(full["leaf"].max() if len(full) else -1) + 1
        self.rows, self.first, self.last = np.zeros(leaves, np.int64), np.zeros(leaves, np.int64), np.full(leaves, -1)
        self.rows[full["leaf"]], self.first[full["leaf"]], self.last[full["leaf"]] = \
            full["count"], (end - full["count"]) // size, (end - 1) // size
        self.parts = int(self.last.max(initial=-1)) + 1

    def ends(self, leaf: Column) -> tuple[Column, Column]:
        """First and last part of a leaf.  Both lists have one entry per leaf."""
        return tuple(F.coalesce(F.get(F.lit(some.tolist()), leaf.cast("int")), F.lit(default))
                     for some, default in ((self.first, 0), (self.last, -1)))

    def deal(self, leaf: str, by: Column) -> Column:
        first, last = self.ends(F.col(leaf))
        return first + F.pmod(by, last - first + 1)

    def of_leaves(self, leaves: str) -> Column:
        """All parts that hold any of some leaves."""
        def parts(leaf: Column) -> Column:
            first, last = self.ends(leaf)
            return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.array_distinct(F.flatten(F.transform(leaves, parts)))


def best_of_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores of each row, ties to the
    smaller id; minus infinity never counts.  Few scores are sorted as they are,
    many are first cut down to those that can be among the largest."""
    real = scores > -np.inf
    if np.count_nonzero(real) > 8 * k * len(scores):
        real &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero(real)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def leaves_top_k(k: int, products: Callable, kind: str, allowed: Callable | None):
    """For one tile of queries and one shard of rows: each query's best k among
    the leaves it visits.  Other leaves cost no products."""
    def best(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("leaf", kind="stable", ignore_index=True)
        asked, data = same_width(matrix(queries["vector"]), matrix(rows["vector"]))
        leaves, starts = np.unique(rows["leaf"].to_numpy(), return_index=True)
        visits = np.zeros((len(queries), leaves[-1] + 1), dtype=bool)
        for row, chosen in zip(visits, queries["leaves"]):
            row[chosen[chosen < len(row)]] = True
        visits = visits[:, leaves]
        blocks = []
        for at, (start, end) in enumerate(zip(starts, np.append(starts[1:], len(rows)))):
            who = np.flatnonzero(visits[:, at])
            if len(who):
                blocks.append((who, start, end, products(asked[who], data[start:end])))
        whole = any(block.dtype == object for *_, block in blocks)  # whole numbers beyond a double's precision
        scores = np.full((len(queries), len(rows)), -np.inf, dtype=object if whole else np.float64)
        for who, start, end, block in blocks:
            scores[who, start:end] = block
        ids = rows["vec_id"].to_numpy()
        scores[queries["own"].to_numpy()[:, None] == ids[None, :]] = -np.inf
        if allowed:
            scores[~allowed(queries, rows, scores)] = -np.inf
        i, j = best_of_rows(scores, ids, k)
        return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[i], "vec_id": ids[j],
                             "score": scores[i, j].astype(kind), "shard": int(key[1])})
    return best


def search_leaves(index: DataFrame, shards: Spans, routed: DataFrame, k: int, products: Callable, kind: str,
                  allowed: Callable | None = None) -> DataFrame:
    """Each query's ``k`` best rows of the leaves it visits: query_id, rank,
    vec_id and score.

    ``index`` has vec_id, vector and leaf, dealt over ``shards``; ``routed`` has query_id, own (a
    vec_id that never matches), vector, home (its own leaf) and leaves.  Both
    should be stored tables.  ``allowed`` may rule out pairs by other columns.

    Queries with neighbouring homes share a tile, since they mostly visit the
    same leaves, and a row goes only to the tiles that visit its leaf.  Leaves
    with very many rows, or queries, are split.
    """
    tiles = Spans(routed, "home", TILE_QUERIES)
    if not shards.parts or not tiles.parts:
        return index.sparkSession.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {'double' if kind == 'float64' else 'long'}")
    asked = materialize(routed.withColumn("tile", tiles.deal("home", F.xxhash64("query_id"))), "query-tiles")
    wanted = materialize(asked.select("tile", F.explode("leaves").alias("leaf")).distinct()
                         .groupBy("leaf").agg(F.collect_list("tile").alias("tiles")), "leaf-tiles")
    left = asked.withColumn("shard", F.explode(shards.of_leaves("leaves")))
    right = join_spread(index.withColumn("shard", shards.deal("leaf", F.monotonically_increasing_id())),
                        wanted, ["leaf"], "vec_id").withColumn("tile", F.explode("tiles")).drop("tiles")
    found = leaves_top_k(k, products, kind, allowed)

    def both(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "shard": []}).astype(
                {"query_id": "int64", "vec_id": "int64", "score": kind, "shard": "int64"})
        return found(key, queries, rows)

    lists = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard")).applyInPandas(
        both, f"query_id long, vec_id long, score {'double' if kind == 'float64' else 'long'}, shard long")
    return merge_top_lists(lists, k, shards.parts)
