"""Order-dependent operators that stay distributed.

A global ``row_number()`` or a ``lag()`` partitioned by a hot key moves all
of its rows into one task.  These helpers instead range-partition on the
ordering, work inside each range, and stitch ranges together with a table
that has one row per range (bounded by the partition count, not the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import checkpoint_root

# Copies of one ordering key are numbered in chunks of this many ids, and the
# chunks are spread over tasks, so even a key repeated by a third of all rows
# never produces all of its ids in one task.
ID_CHUNK = 100_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_ranges(df: DataFrame, cols: list[str], n_parts: int) -> DataFrame:
    """Range-partition on ``cols`` and record each row's range number.

    The ranges come from sampling, and the order rows reach a sample after
    a shuffle is not fixed, so two evaluations could disagree.  The result
    is therefore checkpointed (to the shared checkpoint folder) and every
    later branch reads the same recorded ranges.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n_parts, *cols).withColumn("_range", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_totals(keys: DataFrame, order_cols: list[str], amount: str, out_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``amount`` over all rows that come earlier
    in ``order_cols`` order, which must tell the rows apart.

    Rows are range-partitioned and summed within each range.  The totals of
    earlier ranges come from a table with one row per range.
    """
    ranged = _assign_ranges(keys, order_cols, partitions or _partitions(keys))
    in_range = Window.partitionBy("_range").orderBy(*order_cols) \
                     .rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    summed = ranged.withColumn("_before", F.coalesce(F.sum(amount).over(in_range), F.lit(0)))
    return summed.join(F.broadcast(offsets), "_range") \
                 .withColumn(out_col, F.col("_offset") + F.col("_before")).drop("_range", "_before", "_offset")


def sequence_numbers(df: DataFrame, order_cols: list[str], carry_cols: list[str] | None = None,
                     out_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N by ``order_cols`` without a single-task sort.

    Rows equal in all ``order_cols`` are treated as interchangeable copies:
    they are first collapsed to one row with a count (map-side combine), the
    distinct keys are numbered by the running total of these counts, and each
    key is expanded back to its copies' consecutive ids.  ``carry_cols`` are
    carried from one of the copies.
    """
    carry_cols = carry_cols or []
    n_parts = partitions or _partitions(df)
    keys = df.groupBy(*order_cols).agg(F.count("*").alias("_copies"),
                                       *[F.first(c).alias(c) for c in carry_cols])
    starts = running_totals(keys, order_cols, "_copies", "_earlier", n_parts) \
        .withColumn("_first", F.col("_earlier") + 1) \
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / ID_CHUNK))))
    spread = starts.repartition(n_parts, *order_cols, "_chunk")
    lo = F.col("_first") + F.col("_chunk") * ID_CHUNK
    hi = F.least(F.col("_first") + F.col("_copies") - 1, lo + (ID_CHUNK - 1))
    return spread.select(F.explode(F.sequence(lo, hi)).alias(out_col), *order_cols, *carry_cols)


def previous_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      value: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous row within the group in
    ``order_cols`` order (null for a group's first row).

    Rows are range-partitioned on (group, order), so a hot group spans
    several ranges; ``lag`` runs inside each (group, range), and the first
    row of a range takes the last value of the group's previous range from
    a summary with one row per (group, range).
    """
    n_parts = partitions or _partitions(df)
    ranged = _assign_ranges(df, [*group_cols, *order_cols], n_parts)
    inner = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    with_lag = ranged.withColumn("_lag", F.lag(value).over(inner))
    order_key = F.struct(*order_cols)
    last = ranged.groupBy(*group_cols, "_range").agg(F.max_by(value, order_key).alias("_last"))
    by_range = Window.partitionBy(*group_cols).orderBy("_range")
    carry = last.select(*group_cols, "_range", F.lag("_last").over(by_range).alias("_carry"))
    join_cols = [*group_cols, "_range"]
    return (with_lag.join(carry, join_cols, "left")
            .withColumn(out_col, F.coalesce(F.col("_lag"), F.col("_carry")))
            .drop("_lag", "_carry", "_range"))


# Bucket widths of the interval join, as powers of two in microseconds: about
# 1 second, 17 seconds, 5 minutes, 1 hour, 20 hours, 13 days and 7 months.
WIDTHS = range(20, 45, 4)


def interval_join(rows: DataFrame, row_time: str, intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    """Join each row to every interval ``(lo, hi]`` holding its time; a null
    ``lo`` is open to the past.

    Spark has no range join, so both sides are keyed by time buckets and meet
    by an equi-join, after which the exact bounds are checked.  An interval
    uses the smallest width of which sixteen cover it, so it takes at most 17
    buckets (more only beyond nine years) however long it is, and those of a
    long interval are spread over tasks.  Rows are repeated once per width
    that some interval uses.
    """
    t, start, end = (F.unix_micros(F.col(c)) for c in (row_time, lo, hi))
    first = rows.agg(F.min(t).alias("t")).first()["t"]
    start = F.greatest(F.coalesce(start, F.lit(first) - 1), F.lit(first) - 1)
    fits = [F.when(end - start <= F.lit(16 << w), F.lit(w)) for w in WIDTHS]
    sized = intervals.withColumn("_width", F.coalesce(*fits, F.lit(WIDTHS[-1]))).where(start < end)
    used = sorted(r["_width"] for r in sized.select("_width").distinct().collect())

    def bucket(time: Column, width: int) -> Column:
        return F.shiftright(time, width)

    def by_width(make) -> Column:
        return F.coalesce(*[F.when(F.col("_width") == w, make(w)) for w in WIDTHS])

    keyed = rows.withColumn("_width", F.explode(F.lit(used).cast("array<int>"))) \
                .withColumn("_bucket", by_width(lambda w: bucket(t, w)))
    spread = sized.withColumn("_bucket", F.explode(by_width(lambda w: F.sequence(bucket(start, w), bucket(end, w)))))
    inside = (F.col(row_time) <= F.col(hi)) & (F.col(lo).isNull() | (F.col(row_time) > F.col(lo)))
    return keyed.join(spread, ["_width", "_bucket"]).where(inside).drop("_width", "_bucket")
