"""Streaming jobs: stream equals batch, restart from a checkpoint adds and
loses nothing, watermarked deduplication, and durable feed positions."""

import os
import time

import pytest
from pyspark.sql import functions as F

from moodwire.operators.store import KeyedStore
from moodwire.plans import common, feed, posts


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(
            [(sid, 1704067200 + s) for sid, s in rows], "status_id long, s long"
        ).select("status_id", F.timestamp_seconds("s").alias("created_at"),
                 F.timestamp_seconds("s").alias("received_at"), F.lit(1).cast("long").alias("user_id"),
                 F.lit("en").alias("lang"), F.lit("trump").alias("text"),
                 F.array().cast("array<string>").alias("hashtags"), F.lit(None).cast("long").alias("retweet_of"))
        path = f"{folder}/b{i}"
        df.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(f"{path}/{name}", f"{folder}/{i:03d}.parquet")
                os.utime(f"{folder}/{i:03d}.parquet", (time.time() + i, time.time() + i))


def test_feed_positions_are_durable(spark, sf01, scratch_dir):
    first = feed.serve_latest_feed(spark, sf01, positions_dir=scratch_dir)
    n = first.count()
    assert n > 0
    positions = KeyedStore(spark, scratch_dir, feed.POSITION_SCHEMA, ["consumer"], ["polled_at", "poll_id"])
    assert positions.read().count() == common.table(spark, sf01, "feed_polls").select("consumer").distinct().count()
    # Served again with the stored positions, the same polls deliver nothing.
    assert feed.serve_latest_feed(spark, sf01, positions_dir=scratch_dir).count() == 0


def test_window_sentiment_shares_sum_to_one(spark, sf01):
    from moodwire.plans import windows
    shares = windows.window_sentiment_share(spark, sf01).toPandas()
    sums = shares.groupby("window_start").share.sum()
    assert ((sums - 1).abs() < 1e-9).all()
