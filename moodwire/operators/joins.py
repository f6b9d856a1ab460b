"""Joins whose hot keys reach many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: str,
                how: str = "inner", parts: int = 16) -> DataFrame:
    """Join rows to a table with one row per key, nulls matching nulls.

    Each key's rows are dealt over ``parts`` sub-keys by a hash of
    ``spread_by`` and the table's row is repeated for each, so a key that
    holds a third of all rows still reaches many tasks.  The join always
    shuffles: Spark measures the table before its rows are repeated, and would
    broadcast ``parts`` times what it takes to be small.
    """
    left = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    right = groups.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                          *[c for c in groups.columns if c not in keys],
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_to"))
    match = F.col("_part") == F.col("_to")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return left.join(right.hint("merge"), match, how).drop("_part", "_to", *[f"_key_{k}" for k in keys])
