"""Jobs over the post stream read as a table: selection, projection,
scoring of topic posts and per-post summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.config import work_dir
from moodwire.functions.times import lag_micros, minute_of
from moodwire.operators import tokens as tok
from moodwire.operators import topic
from moodwire.operators.cascades import trace_to_origin
from moodwire.operators.joins import join_spread
from moodwire.operators.model import predict
from moodwire.plans.common import sentiment_model, stop_words, table, train_examples
from moodwire.sources.stop_words import lower_stop_words
from moodwire.sources.tables import store_step


def statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "statuses")


def topic_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.topic_filter(statuses(spark, base_dir))


def language_filter(spark: SparkSession, base_dir: str, lang: str = topic.DEFAULT_LANG) -> DataFrame:
    """Posts of one language, matched exactly."""
    return topic.language_filter(statuses(spark, base_dir), lang).select("status_id", "received_at")


def hashtag_filter(spark: SparkSession, base_dir: str, tag: str = topic.DEFAULT_TAG) -> DataFrame:
    """Posts carrying a hashtag entity equal to the tag, ignoring case."""
    return topic.hashtag_filter(statuses(spark, base_dir), tag).select("status_id", "received_at")


def keyword_filter(spark: SparkSession, base_dir: str, word: str = topic.DEFAULT_WORD) -> DataFrame:
    """Posts with a space-delimited word equal to the keyword, ignoring case."""
    return topic.keyword_filter(statuses(spark, base_dir), word).select("status_id", "received_at")


def topic_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts carrying the topic hashtag or keyword."""
    return topic_posts(spark, base_dir).select("status_id", "received_at")


def post_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post reduced to its creation second and text."""
    return topic.post_projection(statuses(spark, base_dir))


def score_topic_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the stream job: the sentiment of each topic post,
    every delivery kept (each row is scored once, with no window repeats)."""
    model = sentiment_model(spark, base_dir)
    posts = topic_posts(spark, base_dir).select(
        "status_id", "received_at", topic.created_second().alias("created_sec"), "text")
    return predict(model, posts)


def _distinct_topic_posts(spark: SparkSession, base_dir: str, received: Column | None = None) -> DataFrame:
    """One row per distinct topic status: its first delivery's fields and
    the number of kept deliveries (copies pre-combined map-side).  With
    ``received``, only deliveries that meet this condition count."""
    first = F.struct("received_at", "created_at", "text", "user_id", "hashtags", "retweet_of")
    deliveries = topic_posts(spark, base_dir)
    if received is not None:
        deliveries = deliveries.where(received)
    return (deliveries.groupBy("status_id")
            .agg(F.min_by(first, F.col("received_at")).alias("_first"), F.count("*").alias("deliveries"))
            .select("status_id", F.col("_first.created_at").alias("created_at"),
                    F.col("_first.received_at").alias("first_received"), "deliveries",
                    F.col("_first.text").alias("text"), F.col("_first.user_id").alias("user_id"),
                    F.col("_first.hashtags").alias("hashtags"),
                    F.col("_first.retweet_of").alias("retweet_of")))


def scored_distinct_posts(spark: SparkSession, base_dir: str, received: Column | None = None) -> DataFrame:
    """Every distinct topic status scored once from its text."""
    return predict(sentiment_model(spark, base_dir), _distinct_topic_posts(spark, base_dir, received))


def score_distinct_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-post sentiment table: redeliveries and repeats folded."""
    return scored_distinct_posts(spark, base_dir).select(
        "status_id", "created_at", "first_received", "deliveries", "text", "sentiment")


def dedup_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per status: its first delivery, all columns unchanged."""
    s = statuses(spark, base_dir)
    cols = [c for c in s.columns if c != "status_id"]
    return (s.groupBy("status_id")
            .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_first"))
            .select("status_id", *[F.col(f"_first.{c}").alias(c) for c in cols]))


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's topic rows, distinct posts, first/last creation time and
    share of all topic rows."""
    kept = topic_posts(spark, base_dir)
    per_author = kept.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.countDistinct("status_id").alias("posts"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))
    # The total is one number, computed by its own map-side combined count,
    # so the per-author table is never gathered into one partition.
    total = kept.count()
    return per_author.withColumn("share", F.col("rows") / F.lit(float(total)))


def author_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's distinct topic posts by predicted sentiment."""
    scored = topic_posts(spark, base_dir).groupBy("status_id", "user_id") \
        .agg(F.min_by("text", "received_at").alias("text"))
    scored = predict(sentiment_model(spark, base_dir), scored)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    s = F.col("sentiment")
    return scored.groupBy("user_id").agg(
        F.count("*").alias("posts"), n(s == "Positive").alias("positive"),
        n(s == "Neutral").alias("neutral"), n(s == "Negative").alias("negative"),
        n(s.isNull()).alias("unscored"))


def _row_tags(df: DataFrame) -> DataFrame:
    """The distinct lower-cased, non-null hashtags of each row."""
    tags = F.array_distinct(F.filter(F.transform("hashtags", lambda h: F.lower(h)),
                                     lambda h: h.isNotNull()))
    return df.select("*", F.explode(tags).alias("tag"))


def hashtag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many topic rows, and distinct posts, carry each tag."""
    tagged = _row_tags(topic_posts(spark, base_dir).select("status_id", "hashtags"))
    return tagged.groupBy("tag").agg(F.count("*").alias("rows"), F.countDistinct("status_id").alias("posts"))


def top_hashtags(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tags among topic rows, for a trending view.

    Counts are exact: a per-tag count combines map-side into one small row
    per tag and task, so a hot tag costs no more than a rare one, and the
    top k is then a bounded top-n sort.
    """
    freq = hashtag_frequency(spark, base_dir)
    return freq.orderBy(F.desc("rows"), "tag").limit(k).select("tag", F.col("rows").alias("est"))


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct topic posts per tag and predicted sentiment."""
    posts = topic_posts(spark, base_dir).groupBy("status_id").agg(
        F.min_by(F.struct("text", "hashtags"), "received_at").alias("_p"))
    posts = posts.select("status_id", "_p.text", "_p.hashtags")
    scored = predict(sentiment_model(spark, base_dir), posts)
    return _row_tags(scored).groupBy("tag", "sentiment").agg(F.count("*").alias("posts"))


def retweet_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic retweets compared with the post they repost (which may be in
    any language or topic); retweets of posts the table lacks are left out."""
    model = sentiment_model(spark, base_dir)
    retweets = topic_posts(spark, base_dir).where(F.col("retweet_of").isNotNull()) \
        .groupBy("status_id").agg(F.min_by(F.struct("retweet_of", "text"), "received_at").alias("_r")) \
        .select("status_id", "_r.retweet_of", "_r.text")
    # Only posts that some retweet points to are grouped and scored.
    wanted = retweets.select(F.col("retweet_of").alias("status_id")).distinct()
    targets = statuses(spark, base_dir).select("status_id", "text", "received_at").join(wanted, "status_id", "left_semi") \
        .groupBy("status_id").agg(F.min_by("text", "received_at").alias("original_text"))
    scored_targets = predict(model, targets, text_col="original_text", out_col="original_sentiment") \
        .select(F.col("status_id").alias("retweet_of"), "original_sentiment")
    scored = join_spread(predict(model, retweets), scored_targets, ["retweet_of"], "status_id")
    a, b = F.col("sentiment"), F.col("original_sentiment")
    agree = F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(a == b)
    return scored.select("status_id", "retweet_of", "sentiment", "original_sentiment", agree.alias("agree"))


def canned_text_authors(spark: SparkSession, base_dir: str, min_posts: int = 5) -> DataFrame:
    """Authors posting one exact text under at least ``min_posts`` distinct
    statuses, such as automated accounts.

    Most texts are posted once.  Counting rows by a hash of author and text
    leaves these out, so only texts that may be repeated often enough are
    shuffled.  Texts that share a hash stay in together and are counted apart.
    """
    s = statuses(spark, base_dir).where(F.col("text").isNotNull())
    author_text = F.xxhash64("user_id", "text")
    repeated = store_step(s.groupBy(author_text.alias("author_text")).agg(F.count("*").alias("rows"))
                          .where(F.col("rows") >= min_posts).select("author_text"), "repeated-texts")
    s = s.join(repeated, author_text == F.col("author_text"), "left_semi")
    per_status = s.groupBy("user_id", "text", "status_id").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    return (per_status.groupBy("user_id", "text")
            .agg(F.count("*").alias("posts"), F.min("first").alias("first_created"),
                 F.max("last").alias("last_created"))
            .where(F.col("posts") >= min_posts))


def topic_language_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic rows per stored language code and whether the exact language
    filter keeps them."""
    rows = statuses(spark, base_dir).where(topic.topic_only_match())
    return rows.groupBy("lang").agg(F.count("*").alias("rows"), F.countDistinct("status_id").alias("posts")) \
               .withColumn("kept", F.coalesce(F.col("lang") == F.lit(topic.DEFAULT_LANG), F.lit(False)))


def keyword_split_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts holding the keyword as a white-space token that the
    space-only keyword test misses (e.g. after a line break or tab)."""
    en = topic.language_filter(statuses(spark, base_dir))
    return en.where(topic.token_match() & ~topic.keyword_match()).select("status_id", "received_at", "text")


def late_arrivals(spark: SparkSession, base_dir: str, max_lag_seconds: int = 60) -> DataFrame:
    """Rows that arrived more than ``max_lag_seconds`` after creation."""
    lag = lag_micros("received_at", "created_at")
    return statuses(spark, base_dir).select("status_id", "created_at", "received_at", lag.alias("lag_us")) \
        .where(F.col("lag_us") > max_lag_seconds * 1_000_000)


QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def arrival_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per creation minute: exact row count and the 50th, 95th and 99th
    percentile of the arrival lag in milliseconds.

    A mergeable quantile sketch (rank error 1/accuracy) proposes a value
    per quantile.  When that value is repeated, the share of lags at or
    below it can overshoot the quantile, so one more aggregation counts,
    per minute, the lags at or below the proposal and below it and also
    finds the next lower lag; the value whose count is closer to q times
    rows is reported.  Both passes combine map-side per minute.
    """
    lag_ms = lag_micros("received_at", "created_at") / 1000.0
    lags = statuses(spark, base_dir).where("created_at is not null") \
        .select("status_id", minute_of("created_at").alias("minute"), lag_ms.alias("lag"))
    sketch = F.percentile_approx("lag", list(QUANTILES.values()), accuracy)
    proposals = lags.groupBy("minute").agg(F.count("*").alias("rows"), sketch.alias("q"))
    proposals = proposals.select("minute", "rows", *[F.col("q")[i].alias(f"{name}_v")
                                                     for i, name in enumerate(QUANTILES)])
    checks = []
    for name in QUANTILES:
        v = F.col(f"{name}_v")
        checks += [F.sum(F.when(F.col("lag") <= v, 1).otherwise(0)).alias(f"{name}_le"),
                   F.sum(F.when(F.col("lag") < v, 1).otherwise(0)).alias(f"{name}_lt"),
                   F.max(F.when(F.col("lag") < v, F.col("lag"))).alias(f"{name}_below")]
    counted = join_spread(lags, proposals, ["minute"], "status_id").groupBy("minute", "rows", *[f"{n}_v" for n in QUANTILES]) \
                  .agg(*checks)
    picks = []
    for name, q in QUANTILES.items():
        target = F.col("rows") * q
        err_v = F.abs(F.col(f"{name}_le") - target)
        err_below = F.abs(F.col(f"{name}_lt") - target)
        better_below = F.col(f"{name}_below").isNotNull() & (err_below < err_v)
        picks.append(F.when(better_below, F.col(f"{name}_below")).otherwise(F.col(f"{name}_v")).alias(name))
    return counted.select("minute", "rows", *picks)


def sentiment_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored topic rows per creation minute and sentiment."""
    scored = predict(sentiment_model(spark, base_dir), topic_posts(spark, base_dir).select("created_at", "text"))
    return scored.groupBy(minute_of("created_at").alias("minute"), "sentiment").agg(F.count("*").alias("rows"))


def unseen_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of topic posts that no valid training text holds, with how often
    and when they occur: candidates for the next lines to label."""
    ignored = lower_stop_words(stop_words(spark, base_dir))
    used = tok.without_stop_words(tok.marked_tokens(_distinct_topic_posts(spark, base_dir), ["created_at"]), ignored)
    terms = used.groupBy("token").agg(
        F.count("*").alias("occurrences"), F.sum("first_here").alias("posts"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))
    known = tok.marked_tokens(train_examples(spark, base_dir), []).select("token").distinct()
    return terms.join(known, "token", "left_anti")


def repost_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each original post spread: its direct and indirect reposts, the
    longest chain, the authors who took part and the last repost."""
    posts = store_step(dedup_redeliveries(spark, base_dir)
                       .select("status_id", "user_id", "created_at", "retweet_of"), "posts")
    reposts = trace_to_origin(posts, "status_id", "retweet_of")
    spread = reposts.groupBy("origin").agg(
        F.count("*").alias("reposts"), F.max("steps").alias("depth"),
        F.countDistinct("user_id").alias("authors"), F.max("created_at").alias("last_created"))
    origins = posts.select(F.col("status_id").alias("origin"), "user_id")
    return spread.join(origins, "origin").select(
        F.col("origin").alias("origin_id"), "user_id", "reposts", "depth", "authors", "last_created")


def sentiment_counts() -> list[Column]:
    """Posts, and how many of them are predicted positive, neutral or negative
    or have no sentiment."""
    named = {"positive": "Positive", "neutral": "Neutral", "negative": "Negative"}
    return [F.count("*").alias("posts"), *[F.count_if(F.col("sentiment") == name).alias(c) for c, name in named.items()],
            F.count_if(~F.coalesce(F.col("sentiment").isin(*named.values()), F.lit(False))).alias("unscored")]


def compare_topics(spark: SparkSession, base_dir: str, lang: str = topic.DEFAULT_LANG) -> DataFrame:
    """How the posts of one language on each hashtag feel.

    A post is on a topic that it carries as a hashtag or as a word between
    spaces, ignoring case, and counts once in each of its topics.  All words are
    counted, which combines before the shuffle, and those that are no hashtag
    are left out afterwards.  So no post is joined with its topics.
    """
    posts = topic.language_filter(dedup_redeliveries(spark, base_dir), lang)
    lowered = lambda items: F.transform(F.coalesce(items, F.array().cast("array<string>")), F.lower)
    scored = predict(sentiment_model(spark, base_dir), posts.select("text", lowered(F.col("hashtags")).alias("tags")))
    words = F.array_distinct(F.concat("tags", lowered(F.split("text", " "))))
    counts = scored.select("sentiment", F.explode(words).alias("topic")).groupBy("topic").agg(*sentiment_counts())
    topics = posts.select(F.explode(lowered(F.col("hashtags"))).alias("topic")).where("topic <> ''").distinct()
    return counts.join(topics, "topic", "left_semi")


def mood_alerts(spark: SparkSession, base_dir: str, factor: float = 2, alerts_dir: str | None = None) -> DataFrame:
    """Topic posts per creation minute, and whether more than ``factor`` times
    as many of them are negative as in a usual minute of the hour before.
    Minutes with an alert are also written to a table at ``alerts_dir``.

    In the first hour there is nothing to compare with, so ``usual`` is null.
    """
    posts = topic.topic_filter(dedup_redeliveries(spark, base_dir)).select("created_at", "text")
    scored = predict(sentiment_model(spark, base_dir), posts)
    minutes = scored.groupBy(F.floor(F.unix_seconds("created_at") / 60).alias("n")).agg(
        F.count("*").alias("posts"), F.count_if(F.col("sentiment") == "Negative").alias("negative"))
    # These windows run over one row per minute, never over posts.
    by_minute = Window.orderBy("n")
    before = F.coalesce(F.sum("negative").over(by_minute.rangeBetween(-60, -1)), F.lit(0)) / 60
    first = F.min("n").over(by_minute.rangeBetween(Window.unboundedPreceding, 0))
    out = store_step(minutes.withColumn("usual", F.when(F.col("n") - first >= 60, before)).select(
        F.timestamp_seconds(F.col("n") * 60).alias("minute"), "posts", "negative", "usual",
        F.coalesce(F.col("negative") > factor * F.col("usual"), F.lit(False)).alias("alert")), "mood-by-minute")
    out.where("alert").write.parquet(alerts_dir or f"{work_dir(spark, 'mood-alerts')}/alerts")
    return out
