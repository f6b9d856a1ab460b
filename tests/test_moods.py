"""Word effects, topic comparison, alerts and the archived feed, against
recounts row by row."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from moodwire.operators.model import class_probabilities, predict
from moodwire.operators.topic import topic_filter
from moodwire.plans import common, feed, posts, scoring


def test_word_effects_add_up_to_the_score(spark, sf01):
    rows = scoring.explain_scores(spark, sf01).collect()
    total = defaultdict(float)
    for row in rows:
        total[row.request_id] += row.effect
    scored = class_probabilities(common.sentiment_model(spark, sf01), scoring.score_requests(spark, sf01), ["request_id"])
    odds = defaultdict(dict)
    for row in scored.where("label in (0, 4)").collect():
        odds[row.request_id][row.label] = row.probability
    gaps = [np.log(p[4] / p[0]) - total[i] for i, p in odds.items() if min(p.values()) > 1e-200]
    assert len(gaps) > 100 and np.allclose(gaps, np.median(gaps), atol=1e-6)
    words = Counter((r.request_id, r.token) for r in scoring.remove_stopwords(spark, sf01).collect())
    assert {(r.request_id, r.token): r.occurrences for r in rows} == words


def test_topics_match_a_recount(spark, sf01):
    scored = predict(common.sentiment_model(spark, sf01), posts.dedup_redeliveries(spark, sf01).where("lang = 'en'")) \
        .select(F.transform("hashtags", F.lower).alias("tags"), F.lower("text").alias("text"), "sentiment").collect()
    topics = {t for r in scored for t in r.tags or [] if t}
    expected = defaultdict(Counter)
    for r in scored:
        for t in topics & ({*(r.tags or [])} | set((r.text or "").split(" "))):
            expected[t].update([r.sentiment, "posts"])
    got = {r.topic: r for r in posts.compare_topics(spark, sf01).collect()}
    assert set(got) == topics
    for t, n in expected.items():
        assert tuple(got[t])[1:] == (n["posts"], n["Positive"], n["Neutral"], n["Negative"], n[None])


def test_alerts_compare_with_the_hour_before(spark, sf01, scratch_dir):
    rows = posts.mood_alerts(spark, sf01, alerts_dir=f"{scratch_dir}/alerts").orderBy("minute").collect()
    kept = predict(common.sentiment_model(spark, sf01), topic_filter(posts.dedup_redeliveries(spark, sf01)))
    all_posts, negative = Counter(), Counter()
    for r in kept.select(F.floor(F.unix_seconds("created_at") / 60).alias("n"), "sentiment").collect():
        all_posts[r.n] += 1
        negative[r.n] += r.sentiment == "Negative"
    first, minutes = min(all_posts), sorted(all_posts)
    assert [r.posts for r in rows] == [all_posts[n] for n in minutes]
    for r, n in zip(rows, minutes):
        usual = sum(negative[n - k] for k in range(1, 61)) / 60 if n - first >= 60 else None
        assert (r.negative, r.usual) == (negative[n], usual)
        assert r.alert == (usual is not None and r.negative > 2 * usual)
    assert spark.read.parquet(f"{scratch_dir}/alerts").count() == sum(r.alert for r in rows)


def test_archiving_changes_no_later_delivery(spark, sf01, scratch_dir):
    counts = {r.hour: (r.archived, r.live) for r in feed.archive_feed(spark, sf01, scratch_dir).collect()}
    again = {r.hour: (r.archived, r.live) for r in feed.archive_feed(spark, sf01, scratch_dir).collect()}
    assert counts == again
    archive = feed.ArchivedFeed(spark, scratch_dir, feed.sinks.FEED_SCHEMA)
    whole = archive.archived().drop("hour").unionByName(archive.live())
    assert whole.count() == posts.topic_posts(spark, sf01).count() == sum(map(sum, counts.values()))
    polls = common.table(spark, sf01, "feed_polls")
    behind = min(r.at for r in polls.groupBy("consumer").agg(F.max("polled_at").alias("at")).collect())
    archived, live = ([r.received_at for r in part.select("received_at").collect()] for part in (archive.archived(), archive.live()))
    assert archived and max(archived) <= behind and all(at > behind for at in live)
