"""Approximate answers stay within their stated error against exact ones."""

import numpy as np
from pyspark.sql import functions as F

from moodwire.operators import windows as win
from moodwire.plans import posts, windows


def test_arrival_lag_quantiles_within_rank_error(spark, sf01):
    got = posts.arrival_lag_quantiles(spark, sf01).toPandas().set_index("minute")
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1000.0
    df = posts.statuses(spark, sf01).select(posts.minute_of("created_at").alias("minute"), lag.alias("lag")).toPandas()
    for minute, grp in df.groupby("minute"):
        lags = np.sort(grp.lag.values)
        row = got.loc[minute]
        assert row.rows == len(lags)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[col]
            assert lags[0] <= v <= lags[-1]
            assert abs((lags <= v).sum() - q * len(lags)) <= 0.01 * len(lags) + 1


def test_window_distinct_authors_within_error(spark, sf01):
    got = {r.window_start: r.authors for r in windows.window_distinct_authors_approx(spark, sf01).collect()}
    exact_df = win.with_windows(posts.topic_posts(spark, sf01).select("created_at", "user_id")) \
        .groupBy("window_start").agg(F.countDistinct("user_id").alias("n"))
    exact = {r.window_start: r.n for r in exact_df.collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.1 * n


def test_top_hashtags_are_the_most_frequent(spark, sf01):
    top = posts.top_hashtags(spark, sf01, k=20).collect()
    freq = sorted((r.rows for r in posts.hashtag_frequency(spark, sf01).collect()), reverse=True)
    assert len(top) == min(20, len(freq))
    assert sorted((r.est for r in top), reverse=True) == freq[:len(top)]
