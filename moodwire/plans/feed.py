"""Jobs over the live feed: numbering, JSON rendering and serving polls."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.config import work_dir
from moodwire.functions.text import clean_text
from moodwire.operators import feed as fd
from moodwire.operators import topic
from moodwire.operators.archive import ArchivedFeed
from moodwire.operators.model import predict
from moodwire.operators.numbering import NumberedRows
from moodwire.operators.ordering import sequence_numbers
from moodwire.operators.store import KeyedStore, write_id_for
from moodwire.plans.common import sentiment_model, table
from moodwire.plans.posts import topic_posts
from moodwire.plans.store import json_records, write_json_lines
from moodwire.schemas import STATUS_SCHEMA
from moodwire.streaming import sinks

FEED_ORDER = ["created_at", "status_id", "received_at"]

POSITION_SCHEMA = T.StructType([
    T.StructField("consumer", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("poll_id", T.LongType()),
])


def feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed as a table: every kept topic row at its arrival time."""
    return topic_posts(spark, base_dir).select("status_id", "received_at")


def sequence_number(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Topic rows numbered 1..N by (created_at, status_id, received_at).  A
    later run with the same ``root`` sorts only the minutes that got new posts."""
    numbered = NumberedRows(spark, root or work_dir(spark, "sequence-numbers"), STATUS_SCHEMA, FEED_ORDER)
    numbered.update(topic_posts(spark, base_dir).select(*FEED_ORDER))
    return numbered.read().select("id", "status_id", "received_at")


def export_feed_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scored feed as numbered JSON records (id, cleaned text, class
    name), written as JSON lines and returned as a table.  Posts are scored
    before they are numbered, and numbering stores its rows, so writing and
    returning the records scores nothing again."""
    scored = predict(sentiment_model(spark, base_dir), topic_posts(spark, base_dir).select(*FEED_ORDER, "text"),
                     out_col="pred")
    numbered = sequence_numbers(scored, FEED_ORDER, carry_cols=["text", "pred"])
    out = json_records(numbered.select("id", "status_id", clean_text("text").alias("text"), "pred"),
                       "id", "text", "pred")
    write_json_lines(out, out_dir or f"{work_dir(spark, 'export-feed')}/json")
    return out


def serve_latest_feed(spark: SparkSession, base_dir: str, positions_dir: str | None = None) -> DataFrame:
    """Answer each poll with the feed rows added since that consumer's
    previous poll, up to the poll time.

    Consumer positions are durable: they live in a keyed store (one row per
    consumer, its last poll).  A run resumes every consumer from its stored
    position, serves only the polls made after it and then records the new
    positions, so no feed row reaches one consumer twice across runs.
    """
    positions = KeyedStore(spark, positions_dir or work_dir(spark, "feed-positions"),
                           POSITION_SCHEMA, ["consumer"], ["polled_at", "poll_id"]).create_if_absent()
    polls = fd.polls_after_positions(table(spark, base_dir, "feed_polls"), positions.read())
    delivered = fd.deliveries(feed_rows(spark, base_dir), polls)
    positions.upsert(fd.consumer_positions(polls), write_id_for(time.time_ns()))
    return delivered.select("poll_id", "consumer", "status_id", "received_at")


def drain_shared_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One shared queue emptied by whichever client polls first."""
    polls = table(spark, base_dir, "feed_polls")
    return fd.deliveries(feed_rows(spark, base_dir), polls, shared=True) \
             .select("poll_id", "consumer", "status_id", "received_at")


def consumer_delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer: polls made, rows delivered, empty polls, largest batch."""
    return fd.delivery_stats(feed_rows(spark, base_dir), table(spark, base_dir, "feed_polls"))


def archive_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Move the scored results that every consumer has received into an hourly
    archive, and count per hour of arrival what is archived and what is live.

    A consumer has received what arrived up to its last poll, so the consumer
    that is furthest behind decides.  What stays is all that any of them can
    still be sent.  Without new polls nothing moves.
    """
    feed = ArchivedFeed(spark, root or work_dir(spark, "archived-feed"), sinks.FEED_SCHEMA)
    feed.create_if_absent(predict(sentiment_model(spark, base_dir), topic_posts(spark, base_dir).select(
        "status_id", "created_at", "received_at", topic.created_second().alias("created_sec"), "text")))
    last_polls = table(spark, base_dir, "feed_polls").groupBy("consumer").agg(F.max("polled_at").alias("at"))
    behind = last_polls.agg(F.min(F.unix_micros("at"))).first()[0]
    if behind is not None:
        feed.archive(F.unix_micros("received_at") <= behind)
    places = feed.archived().select("hour", F.lit(1).alias("archived"), F.lit(0).alias("live")).unionByName(
        feed.live().select(F.date_trunc("hour", "received_at").alias("hour"), F.lit(0).alias("archived"), F.lit(1).alias("live")))
    return places.groupBy("hour").agg(F.sum("archived").alias("archived"), F.sum("live").alias("live"))
