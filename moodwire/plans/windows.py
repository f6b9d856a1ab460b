"""Sliding-window views of the topic posts, as the live view shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.operators import windows as win
from moodwire.operators.model import predict
from moodwire.plans.common import sentiment_model
from moodwire.plans.posts import topic_posts


def sliding_window_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic row in each of the four windows holding its creation time."""
    return win.with_windows(topic_posts(spark, base_dir).select("status_id", "received_at", "created_at")) \
              .select("status_id", "received_at", "window_start", "window_end")


def window_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic rows and distinct posts per window."""
    return win.window_counts(topic_posts(spark, base_dir))


def classify_windows_fourfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic row scored once and listed in all four of its windows,
    making the fourfold repetition of a per-window scorer visible."""
    scored = predict(sentiment_model(spark, base_dir),
                     topic_posts(spark, base_dir).select("status_id", "received_at", "created_at", "text"))
    return win.with_windows(scored).select("window_start", "status_id", "received_at", "sentiment")


def window_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct topic posts per window and predicted sentiment."""
    scored = predict(sentiment_model(spark, base_dir),
                     topic_posts(spark, base_dir).select("status_id", "created_at", "text"))
    return win.window_counts(scored, by=["sentiment"]).select("window_start", "sentiment", "posts")


def window_distinct_authors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors of topic posts per window."""
    return win.window_distinct_authors(topic_posts(spark, base_dir))


def window_late_corrections(spark: SparkSession, base_dir: str, grace_seconds: int = 0) -> DataFrame:
    """How each window's topic count grows after the window closed."""
    return win.window_late_corrections(topic_posts(spark, base_dir), grace_seconds) \
              .select("window_start", "window_end", "on_time", "final", "late")


def window_sentiment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each predicted sentiment among a window's distinct topic
    posts, the mood gauge of the live view.  The per-window total is a
    window over at most one row per sentiment of that window."""
    counts = window_sentiment_counts(spark, base_dir)
    per_window = Window.partitionBy("window_start")
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                         "sentiment", "posts",
                         (F.col("posts") / F.sum("posts").over(per_window)).alias("share"))
