"""Hard negatives: rows of another label that are almost as near as a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import hashed_sample, materialize
from moodwire.llm.leaf_search import Spans, search_leaves
from moodwire.llm.neighbours import fitted
from moodwire.llm.search import SHARD_ROWS, integer_products, matrix, usable

ROUTED = ("query_id long, own long, vector array<double>, label long, least double, most double, home long, "
          "leaves array<long>")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T))


class HyperplaneTree:
    """Split points, each with the rows nearer to it than to its siblings.

    ``low`` and ``high`` hold, for each subtree and each of its siblings' split
    points (and its own), how near and how far its rows lie from that point.
    They are known once all rows are filed.
    """

    def __init__(self, sample: np.ndarray, branches: int = 8, leaf_rows: int = 64, seed: int = 7):
        self.points, self.children, self.leaf_number = [np.zeros(sample.shape[1])], [[]], {}
        rng, todo = np.random.default_rng(seed), [(0, sample)]
        while todo:
            node, rows = todo.pop()
            points = self.spread(rows, branches, rng) if len(rows) > leaf_rows else []
            if len(points) < 2:
                self.leaf_number[node] = len(self.leaf_number)
                continue
            nearest = distances(rows, points).argmin(axis=1)
            for k, point in enumerate(points):
                self.children[node].append(len(self.points))
                todo.append((len(self.points), rows[nearest == k]))
                self.points.append(point)
                self.children.append([])
        self.points = np.array(self.points)
        self.low, self.high = np.full((len(self.points), branches), np.inf), np.full((len(self.points), branches), -np.inf)

    @staticmethod
    def spread(rows: np.ndarray, branches: int, rng: np.random.Generator) -> np.ndarray:
        """Up to ``branches`` rows that lie far from each other."""
        some = rows[rng.choice(len(rows), min(len(rows), 3 * branches), replace=False)]
        chosen, far = [0], distances(some, some[:1])[:, 0]
        while len(chosen) < branches and far.max() > 1e-6:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, distances(some, some[chosen[-1:]])[:, 0])
        return some[chosen]

    def steps(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """How vectors go down the tree: each node reached, which vectors reach
        it, and their distances to the split points of it and its siblings."""
        todo = [(0, np.arange(len(vectors)), None)]
        while todo:
            node, rows, far = todo.pop()
            yield node, rows, far
            if self.children[node]:
                far = distances(vectors[rows], self.points[self.children[node]])
                nearest = far.argmin(axis=1)
                todo += [(child, rows[nearest == k], far[nearest == k])
                         for k, child in enumerate(self.children[node]) if (nearest == k).any()]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), dtype=np.int64)
        for node, rows, _ in self.steps(vectors):
            out[rows] = self.leaf_number.get(node, -1)
        return out

    def ranges(self, vectors: np.ndarray) -> pd.DataFrame:
        found = [(node, place, low, high) for node, _, far in self.steps(vectors) if far is not None
                 for place, (low, high) in enumerate(zip(far.min(axis=0), far.max(axis=0)))]
        return pd.DataFrame(found, columns=["node", "place", "low", "high"])

    def visited(self, queries: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows between ``near`` and ``far`` of each query.

        A row that far from the query is at least ``far`` short of the query's
        own distance from a split point, and so on: this gives an interval of
        distances from that point.  A subtree whose rows all lie outside it, for
        any of the points, is left out.
        """
        alive = np.zeros((len(queries), len(self.points)), dtype=bool)
        alive[:, 0] = True
        for node, children in enumerate(self.children):
            if children:
                to_point = distances(queries, self.points[children])
                least = np.maximum(near[:, None] - to_point, to_point - far[:, None])
                most = to_point + far[:, None]
                for child in children:
                    low, high = self.low[child, :len(children)], self.high[child, :len(children)]
                    alive[:, child] = alive[:, node] & ((least <= high) & (most >= low)).all(axis=1)
        return alive[:, sorted(self.leaf_number, key=self.leaf_number.get)]


class WindowSearch:
    """Exact search for the best rows whose scores lie in a window."""

    def __init__(self, rows: DataFrame, scale: int, sample_rows: int):
        """``rows`` has vec_id, vector and label."""
        self.scale = scale
        whole = F.transform("vector", lambda x: F.floor(scale * x).cast("double"))
        facts = rows.agg(F.max(F.size("vector")).alias("width"), F.sqrt(F.max(F.aggregate(
            whole, F.lit(0.0), lambda total, x: total + x * x))).alias("norm")).first()
        # Lengths and distances are rounded; this much more than they can be off.
        self.width, self.norm = width, norm = facts.width, facts.norm * (1 + 1e-9) + 1e-9
        self.slack = 1e-5 * (1 + norm)
        self.sample = hashed_sample(rows, "vec_id", sample_rows).toPandas()
        lifted = lambda vectors: fitted(np.floor(scale * matrix(vectors)), width, norm)
        self.tree = tree = HyperplaneTree(lifted(self.sample["vector"]))

        def file_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=tree.leaf_of(lifted(batch["vector"])))

        def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield tree.ranges(lifted(batch["vector"]))

        self.index = materialize(rows.mapInPandas(
            file_rows, "vec_id long, vector array<double>, label long, leaf long"), "negative-index")
        self.shards = Spans(self.index, "leaf", SHARD_ROWS)
        # At most one row per node of the tree and sibling.
        found = self.index.select("vector").mapInPandas(ranges, "node long, place long, low double, high double") \
            .groupBy("node", "place").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
        tree.low[found["node"], found["place"]] = found["low"]
        tree.high[found["node"], found["place"]] = found["high"]

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Each query's ``k`` best rows of its own label, or of others:
        query_id, rank, vec_id, score.

        ``queries`` has query_id, own (a vec_id that never matches), vector,
        label, and least and most, the ends of its window of scores.  The k-th
        best row of the sample narrows the window from below.
        """
        products, tree, sample = integer_products(self.scale), self.tree, self.sample
        norm, slack, scale, width = self.norm, self.slack, self.scale, self.width
        data, ids, labels = matrix(sample["vector"]), sample["vec_id"].to_numpy(), sample["label"].to_numpy()

        def matching(queries: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
            column = lambda name: queries[name].to_numpy()[:, None]
            return ((column("label") == labels) == same_label) & (column("own") != ids) \
                & (scores >= column("least")) & (scores <= column("most"))

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.iloc[at:at + 256]
                    asked = matrix(part["vector"])
                    asked = np.pad(asked, ((0, 0), (0, max(0, data.shape[1] - asked.shape[1]))))
                    scores = products(asked, np.pad(data, ((0, 0), (0, asked.shape[1] - data.shape[1])))).astype(np.float64)
                    scores[~matching(part, ids, labels, scores)] = -np.inf
                    least = part["least"].to_numpy()
                    if len(ids) >= k:
                        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
                    most, whole = part["most"].to_numpy(), fitted(np.floor(scale * asked), width, 0.0)
                    square = (whole ** 2).sum(axis=1) + norm ** 2
                    far, near = (np.sqrt(np.maximum(0, square - 2 * end)) for end in (least, most))
                    visits = tree.visited(whole, near - slack, far + slack)
                    yield part.assign(least=least, home=tree.leaf_of(whole), leaves=[np.flatnonzero(v) for v in visits])

        routed = materialize(queries.mapInPandas(route, ROUTED), "routed-windows")
        return search_leaves(
            self.index, self.shards, routed, k, products, "int64",
            lambda queries, rows, scores: matching(queries, rows["vec_id"].to_numpy(), rows["label"].to_numpy(), scores))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256, sample_rows: int = 10_000,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same
    label, the ``negatives`` nearest rows of other labels that score within
    ``window`` percent of the positive: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    A score is the inner product of vectors whose components x count as
    floor(scale * x), a whole number.  Ties go to the smaller id.  Negatives
    above the window are left out, since such rows are often mislabelled.  A
    positive with a score below 0 has no window.

    A tree of split points, chosen from at most ``sample_rows`` rows, files all
    rows.  For each window it leaves out the subtrees that cannot hold a row in
    it, and what remains is searched exactly, so no row is missed.

    Rows without an id or a label, and vectors that are null or hold null or
    non-finite components, take no part; shorter vectors count as if filled up
    with zeros.  Anchors that repeat an id are asked once, and a row never
    matches an anchor of its own id.  Repeated rows are separate results, but
    each positive id is listed once for an anchor and score.  Other columns are
    ignored, and no rows or no anchors give no result.
    """
    def vectors(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
            F.col(label_col).cast("long").alias("label"))

    data = vectors(rows)
    asked = vectors(anchors).groupBy(F.col("vec_id").alias("anchor_id")) \
                            .agg(F.min(F.struct("vector", "label")).alias("anchor")).select("anchor_id", "anchor.*")
    if data.isEmpty():
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    search, inf = WindowSearch(data, scale, sample_rows), float("inf")
    near = search.best(asked.select(F.col("anchor_id").alias("query_id"), F.col("anchor_id").alias("own"), "vector",
                                    "label", F.lit(-inf).alias("least"), F.lit(inf).alias("most")), positives, True)
    pairs = near.where("score >= 0").select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                                            F.col("score").alias("positive_score")).distinct()
    windows = materialize(pairs.join(asked, "anchor_id").withColumn("query_id", F.monotonically_increasing_id()), "windows")
    percent = lambda p: F.col("positive_score") * p / 100
    hard = search.best(windows.select("query_id", F.col("anchor_id").alias("own"), "vector", "label",
                                      F.ceil(percent(window[0])).cast("double").alias("least"),
                                      F.floor(percent(window[1])).cast("double").alias("most")), negatives, False)
    return hard.join(windows.select("query_id", "anchor_id", "positive_id", "positive_score"), "query_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
