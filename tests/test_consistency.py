"""Relations that must hold between jobs whose rows depend on the fitted
classifier, so no SQL statement can state them."""

from pyspark.sql import functions as F

from moodwire.operators.model import predict
from moodwire.plans import posts, windows
from moodwire.plans.common import sentiment_model


def _dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, list) else r[key]: r[value] for r in df.collect()}


def test_hashtag_sentiment_sums_to_tag_posts(spark, sf01):
    by_sent = posts.hashtag_sentiment(spark, sf01).groupBy("tag").agg(F.sum("posts").alias("n"))
    assert _dict(by_sent, "tag", "n") == _dict(posts.hashtag_frequency(spark, sf01), "tag", "posts")


def test_author_sentiment_counts_add_up(spark, sf01):
    rows = posts.author_sentiment(spark, sf01).collect()
    assert all(r.positive + r.neutral + r.negative + r.unscored == r.posts for r in rows)
    assert {r.user_id: r.posts for r in rows} == _dict(posts.author_activity(spark, sf01), "user_id", "posts")


def test_window_sentiment_counts_sum_to_window_posts(spark, sf01):
    per_window = windows.window_sentiment_counts(spark, sf01).groupBy("window_start").agg(F.sum("posts").alias("n"))
    assert _dict(per_window, "window_start", "n") == _dict(windows.window_topic_counts(spark, sf01), "window_start", "posts")


def test_sentiment_by_minute_sums_to_topic_rows(spark, sf01):
    got = posts.sentiment_by_minute(spark, sf01).groupBy("minute").agg(F.sum("rows").alias("n"))
    exact = posts.topic_posts(spark, sf01).groupBy(posts.minute_of("created_at").alias("minute")).count()
    assert _dict(got, "minute", "n") == _dict(exact, "minute", "count")


def test_fourfold_windows_repeat_one_sentiment(spark, sf01):
    four = windows.classify_windows_fourfold(spark, sf01)
    scored = posts.score_topic_posts(spark, sf01)
    assert four.count() == 4 * scored.count()
    per_row = four.groupBy("status_id", "received_at").agg(F.countDistinct(F.coalesce("sentiment", F.lit("<null>"))).alias("k"))
    assert per_row.where("k != 1").count() == 0
    joined = four.join(scored.select("status_id", "received_at", F.col("sentiment").alias("s")),
                       ["status_id", "received_at"])
    assert joined.where(~F.col("sentiment").eqNullSafe(F.col("s"))).count() == 0


def test_distinct_posts_match_per_row_scores(spark, sf01):
    distinct = posts.score_distinct_posts(spark, sf01)
    per_row = posts.score_topic_posts(spark, sf01)
    assert distinct.count() == per_row.select("status_id").distinct().count()
    assert distinct.agg(F.sum("deliveries")).first()[0] == per_row.count()
    joined = distinct.join(per_row.select("status_id", F.col("sentiment").alias("s")), "status_id")
    assert joined.where(~F.col("sentiment").eqNullSafe(F.col("s"))).count() == 0


def test_retweet_agreement_compares_first_deliveries(spark, sf01):
    first = predict(sentiment_model(spark, sf01), posts.dedup_redeliveries(spark, sf01)).collect()
    sentiment = {r.status_id: r.sentiment for r in first}
    on_topic = {r.status_id for r in posts.topic_posts(spark, sf01).select("status_id").distinct().collect()}
    expected = {}
    for r in first:
        if r.status_id in on_topic and r.retweet_of in sentiment:
            a, b = r.sentiment, sentiment[r.retweet_of]
            expected[r.status_id] = (r.retweet_of, a, b, None if a is None or b is None else a == b)
    rows = posts.retweet_agreement(spark, sf01).collect()
    assert expected and len(rows) == len(expected)
    assert {r.status_id: tuple(r)[1:] for r in rows} == expected
