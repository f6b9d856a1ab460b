"""Jobs that score texts sent for classification, and the token views of
those texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import work_dir
from moodwire.functions.labels import NEGATIVE, POSITIVE
from moodwire.functions.text import tokens
from moodwire.operators import tokens as tok
from moodwire.operators.joins import join_spread
from moodwire.operators.model import class_probabilities, load_model, load_or_train, predict, save_model
from moodwire.plans import common
from moodwire.sources.stop_words import lower_stop_words


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.table(spark, base_dir, "score_requests")


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every requested text in one distributed pass."""
    model = common.sentiment_model(spark, base_dir)
    return predict(model, score_requests(spark, base_dir)).select(
        "request_id", "requested_at", "text", "sentiment")


def score_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's probability for every class, per request with text."""
    model = common.sentiment_model(spark, base_dir)
    return class_probabilities(model, score_requests(spark, base_dir), ["request_id"])


def load_or_train_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the model at ``model_path`` if it exists, else train and save it
    there; then score every request."""
    path = model_path or f"{work_dir(spark, 'load-or-train')}/model"
    model, _ = load_or_train(spark, path, lambda: common.sentiment_model(spark, base_dir))
    return predict(model, score_requests(spark, base_dir)).select("request_id", "sentiment")


def model_reload_predict(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict with the fitted model and with the same model saved and
    loaded back; both columns must agree on every row."""
    model = common.sentiment_model(spark, base_dir)
    path = model_path or f"{work_dir(spark, 'reload')}/model"
    save_model(model, path)
    loaded = load_model(path)
    requests = score_requests(spark, base_dir).select("request_id", "text")
    before = predict(model, requests, out_col="before")
    return predict(loaded, before, out_col="after").select("request_id", "before", "after")


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request and token, with the token's 1-based position."""
    return tok.token_rows(score_requests(spark, base_dir), ["request_id"])


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens left after stop-word removal, keeping their original position."""
    return tok.without_stop_words(tokenize(spark, base_dir),
                                  lower_stop_words(common.stop_words(spark, base_dir)))


def hashing_tf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remaining tokens of each request counted in 1,000 hash buckets."""
    return tok.term_counts(score_requests(spark, base_dir), ["request_id"], common.stop_words(spark, base_dir))


def explain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each word of a request speaks for Positive (above 0) or
    Negative (below 0): what its occurrences add to the log of the ratio of the
    two probabilities.  The classifier is linear, so the effects of a request
    sum to that log, less a constant that all requests share.  Words in one
    hash bucket have one weight."""
    lr = common.sentiment_model(spark, base_dir).stages[-1]
    # One number per bucket, so the list is as short as the feature vector.
    weights = lr.coefficientMatrix.toArray()
    leaning = (weights[POSITIVE] - weights[NEGATIVE]).tolist()
    words = remove_stopwords(spark, base_dir).groupBy("request_id", "token").agg(F.count("*").alias("occurrences"))
    return tok.token_buckets(words).select(
        "request_id", "token", "occurrences", (F.col("occurrences") * F.get(F.lit(leaning), "bucket")).alias("effect"))


def request_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose texts are equal for scoring (same token list after
    stop-word removal) form one group, named by its least request_id."""
    stop = lower_stop_words(common.stop_words(spark, base_dir))
    req = score_requests(spark, base_dir).where(F.col("text").isNotNull())
    terms = F.filter(tokens("text"), lambda t: ~F.lower(t).isin(stop))
    keyed = req.select("request_id", terms.alias("terms"))
    # A hot repeated text is combined before the shuffle, and its members are
    # spread over tasks to meet their group again.
    groups = keyed.groupBy("terms").agg(F.min("request_id").alias("group_id"),
                                        F.count("*").alias("group_size"))
    return join_spread(keyed, groups, ["terms"], "request_id").select("request_id", "group_id", "group_size")


def rescore_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-score every stored result with the current model and flag where
    the new class differs from the stored one (nulls compare as values)."""
    model = common.sentiment_model(spark, base_dir)
    stored = common.table(spark, base_dir, "stored_tweets")
    scored = predict(model, stored, text_col="tw_text", out_col="new_class")
    return scored.select("tw_id", "tw_text", "tw_class", "new_class",
                         (~F.col("new_class").eqNullSafe(F.col("tw_class"))).alias("changed"))
