"""Sliding event-time windows over posts.

Windows are ``[start, start + length)``, starting every ``slide`` at whole
multiples of the slide since 1970-01-01 UTC, so with 60 s windows sliding by
15 s every post lies in exactly four windows.

The counts below group posts by *pane* first, a stretch as long as the slide.
A window is four neighbouring panes, so only the small table of panes is
repeated fourfold, never the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "15 seconds"
PANES = 4  # per window

# Sketch size of the distinct-author estimate: 2^14 registers give a
# relative standard error of about 0.8%, and small counts are kept as exact
# coupon lists.
HLL_LG_K = 14


def with_windows(df: DataFrame, ts: str = "created_at", length: str = WINDOW_LENGTH,
                 slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per input row and window holding ``ts``, with
    ``window_start`` and ``window_end``."""
    w = F.window(ts, length, slide)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), "*")


def pane_start(ts: str) -> Column:
    return F.window(ts, WINDOW_SLIDE).start


def each_window(panes: DataFrame) -> DataFrame:
    """Repeat each row of a table by ``pane`` for the windows that hold the
    pane.  ``later`` says how many panes before it the window starts."""
    slide = F.expr(f"INTERVAL {WINDOW_SLIDE}")
    repeated = panes.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(PANES - 1))))
    start = F.col("pane") - F.col("later") * slide
    return repeated.withColumn("window_start", start).withColumn("window_end", start + F.expr(f"INTERVAL {WINDOW_LENGTH}"))


def window_counts(posts: DataFrame, ts: str = "created_at", by: list[str] | None = None) -> DataFrame:
    """Rows and distinct status ids per window, and per value of ``by``.

    A status may have rows in several panes.  In each of them it counts only
    for the windows that do not hold its previous pane, so it counts once in
    every window.  Its rows are brought together by the only large shuffle.
    """
    by = by or []
    status = Window.partitionBy("status_id", *by).orderBy("pane")
    seconds = lambda c: F.unix_seconds(F.col(c))
    held = posts.select("status_id", *by, pane_start(ts).alias("pane")).repartition("status_id") \
        .groupBy("status_id", *by, "pane").agg(F.count("*").alias("rows")).withColumn("before", F.lag("pane").over(status))
    slide = int(WINDOW_SLIDE.split()[0])
    new = F.coalesce(F.least(F.lit(PANES), ((seconds("pane") - seconds("before")) / slide).cast("int")), F.lit(PANES))
    panes = held.groupBy("pane", new.alias("new"), *by).agg(F.sum("rows").alias("rows"), F.count("*").alias("posts"))
    return each_window(panes).groupBy("window_start", "window_end", *by).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("later") < F.col("new"), F.col("posts")).otherwise(0)).alias("posts"))


def window_distinct_authors(posts: DataFrame, ts: str = "created_at", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct authors per window from mergeable HLL sketches:
    each task builds a bounded sketch per pane, so a busy pane costs no more
    memory than a quiet one, and four of them make a window."""
    panes = posts.groupBy(pane_start(ts).alias("pane")).agg(F.hll_sketch_agg("user_id", lg_k).alias("authors"))
    return each_window(panes).groupBy("window_start", "window_end") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))


def window_late_corrections(posts: DataFrame, grace_seconds: int = 0, ts: str = "created_at") -> DataFrame:
    """Per window: rows that arrived before the window closed (plus grace),
    all rows, and the difference; only windows that changed after closing.

    A pane's windows close one slide after the other, so a pane keeps one count
    of punctual rows for each.
    """
    pane, slide = pane_start(ts), int(WINDOW_SLIDE.split()[0])
    closes = lambda later: pane + F.expr(f"INTERVAL {(PANES - later) * slide + int(grace_seconds)} SECONDS")
    panes = posts.groupBy(pane.alias("pane")).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(F.col("received_at") < closes(later)) for later in range(PANES)]).alias("punctual"))
    counts = each_window(panes).groupBy("window_start", "window_end").agg(
        F.sum(F.get("punctual", F.col("later"))).alias("on_time"), F.sum("rows").alias("final"))
    return counts.withColumn("late", F.col("final") - F.col("on_time")).where(F.col("late") > 0)
