"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import materialize
from moodwire.operators.joins import join_spread


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour of u as ``low``."""
    return join_spread(edges, edges.groupBy("u").agg(F.min("v").alias("low")), ["u"], "v")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest id reachable, for every linked
    node that is not itself the smallest.

    ``links`` holds pairs a, b in any order, repeats and self-links allowed.
    Large-star steps tie a node's larger neighbours to its smallest one, and
    small-star steps do the same for its smaller ones, until only stars are
    left.  Both keep the components, and the number of edges never grows.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct(), "edges")
    mark = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("hash")
    before = edges.agg(F.count("*").alias("n"), mark).first()
    while before.n:
        both = edges.union(edges.select("v", "u"))
        large = _towards_smallest(both).where("v > u") \
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        pulled = _towards_smallest(large)
        small = pulled.select("u", F.col("low").alias("v")) \
            .union(pulled.where("v <> low").select("v", "low")).distinct()
        edges = materialize(small, "edges")
        after = edges.agg(F.count("*").alias("n"), mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
