"""Sequence numbers that are kept, so that new rows do not sort the old ones again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.operators.ordering import running_totals, sequence_numbers
from moodwire.operators.store import KeyedStore
from moodwire.sources.tables import store_step

SLOT_SECONDS = 60
NO_TIME = -1 << 62  # the slot of rows without a time, which come first
SLOT_SCHEMA = T.StructType([
    T.StructField("slot", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("skipped", T.LongType()),
])


class NumberedRows:
    """Rows of a growing table, numbered 1..N by ``order_cols``, of which the
    first is a time.

    Time is cut into slots.  An update counts the rows per slot and numbers
    only the slots whose count has changed, as one *part*.  A table with
    one row per slot tells which part holds the slot's rows, and how many rows
    of that part come before them.  A row's number is then its place in the slot
    plus the rows of all earlier slots, so a late post moves later numbers
    without touching their rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, order_cols: list[str]):
        self.spark, self.parts, self.order_cols = spark, f"{root.rstrip('/')}/parts", order_cols
        self.schema = T.StructType([*[schema[c] for c in order_cols], SLOT_SCHEMA["slot"], SLOT_SCHEMA["part"],
                                    T.StructField("place", T.LongType())])
        self.slots = KeyedStore(spark, f"{root.rstrip('/')}/slots", SLOT_SCHEMA, ["slot"])

    def update(self, rows: DataFrame) -> int:
        """Bring the numbers up to date with ``rows``, the whole table as it is
        now, to which rows are only ever added.  Returns how many slots changed."""
        slot = F.floor(F.unix_seconds(self.order_cols[0]) / SLOT_SECONDS)
        rows = rows.select(*self.order_cols, F.coalesce(slot, F.lit(NO_TIME)).alias("slot"))
        changed = store_step(rows.groupBy("slot").agg(F.count("*").alias("rows"))
                             .join(self.slots.read().select("slot", "rows"), ["slot", "rows"], "left_anti"), "changed-slots")
        n = changed.count()
        if n:
            part = f"update-{uuid.uuid4().hex}"
            sequence_numbers(rows.join(changed.select("slot"), "slot", "left_semi"), self.order_cols, ["slot"], "place") \
                .write.parquet(f"{self.parts}/part={part}")
            self.slots.upsert(running_totals(changed, ["slot"], "rows", "skipped").withColumn("part", F.lit(part)))
        return n

    def read(self, out_col: str = "id") -> DataFrame:
        """All rows with their numbers.  Nothing is sorted but the table of slots."""
        slots = self.slots.read()
        if slots.isEmpty():
            return self.spark.createDataFrame([], self.schema).select(F.col("place").alias(out_col), *self.order_cols)
        slots = running_totals(slots, ["slot"], "rows", "earlier")
        rows = self.spark.read.schema(self.schema).parquet(self.parts)
        return rows.join(slots, ["slot", "part"]) \
            .select((F.col("place") - F.col("skipped") + F.col("earlier")).alias(out_col), *self.order_cols)
