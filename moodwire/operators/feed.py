"""Serving the live feed to polling clients.

The feed is an append-only log of scored posts, each entering at its
``received_at``.  A poll returns the rows that arrived since the client's
previous poll, up to the poll time.  Replaying a table of polls is an
interval join: every poll owns the interval (previous poll, this poll], and
each feed row meets the polls whose interval holds its arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.ordering import interval_join, previous_in_order, running_totals

POLL_ORDER = ["polled_at", "poll_id"]


def poll_intervals(polls: DataFrame, shared: bool = False) -> DataFrame:
    """Each poll with ``since``, the time of the previous poll: of the same
    consumer, or of any consumer when the queue is ``shared``.  Polls at
    the same time are served in poll_id order, so the later one owns an
    empty interval."""
    group = [] if shared else ["consumer"]
    out = previous_in_order(polls, group, POLL_ORDER, "polled_at", "since")
    if "resume_at" in polls.columns:
        # A consumer's first poll of a run starts at its stored position.
        out = out.withColumn("since", F.coalesce("since", "resume_at"))
    return out


def deliveries(feed: DataFrame, polls: DataFrame, shared: bool = False) -> DataFrame:
    """One row per poll and delivered feed row.

    Per consumer (``shared=False``) each consumer keeps its own position;
    with ``shared=True`` one queue is emptied by whichever client polls
    first.  Feed rows after the last poll are never delivered; repeated
    feed rows are delivered as often as they occur.
    """
    intervals = poll_intervals(polls, shared).select("poll_id", "consumer", "since", "polled_at")
    return interval_join(feed, "received_at", intervals, "since", "polled_at")


def delivery_stats(feed: DataFrame, polls: DataFrame) -> DataFrame:
    """Per consumer: polls, rows delivered, empty polls and largest batch.

    A poll delivers the rows the feed held at that time, less those it held
    at the consumer's previous poll, so no row is matched with a poll.
    """
    times = feed.groupBy(F.col("received_at").alias("at")).agg(F.count("*").alias("rows")) \
        .unionByName(polls.select(F.col("polled_at").alias("at"), F.lit(0).alias("rows")).distinct()) \
        .groupBy("at").agg(F.sum("rows").alias("rows"))
    held = running_totals(times, ["at"], "rows", "earlier") \
        .select(F.col("at").alias("polled_at"), (F.col("earlier") + F.col("rows")).alias("held"))
    seen = previous_in_order(polls.select("consumer", *POLL_ORDER).join(held, "polled_at"),
                             ["consumer"], POLL_ORDER, "held", "held_before")
    batch = F.col("held") - F.coalesce("held_before", F.lit(0))
    return seen.withColumn("batch", batch).groupBy("consumer").agg(
        F.count("*").alias("polls"), F.sum("batch").alias("delivered"),
        F.count_if(F.col("batch") == 0).alias("empty_polls"), F.max("batch").alias("max_batch"))


def consumer_positions(polls: DataFrame) -> DataFrame:
    """The durable position of every consumer: its last poll."""
    last = F.max_by(F.struct(*POLL_ORDER), F.struct(*POLL_ORDER))
    return polls.groupBy("consumer").agg(last.alias("_last")) \
                .select("consumer", F.col("_last.polled_at").alias("polled_at"),
                        F.col("_last.poll_id").alias("poll_id"))


def polls_after_positions(polls: DataFrame, positions: DataFrame) -> DataFrame:
    """Polls made after each consumer's stored position (a consumer with no
    position keeps all its polls), with that position as ``resume_at``."""
    pos = positions.select("consumer", F.col("polled_at").alias("resume_at"),
                           F.col("poll_id").alias("resume_poll"))
    joined = polls.join(pos, "consumer", "left")
    after = (F.col("resume_at").isNull() | (F.col("polled_at") > F.col("resume_at"))
             | ((F.col("polled_at") == F.col("resume_at")) & (F.col("poll_id") > F.col("resume_poll"))))
    return joined.where(after).drop("resume_poll")
