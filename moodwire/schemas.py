"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

STATUS_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet_of", T.LongType()),
])

TRAINING_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STOP_WORD_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

STORED_RESULT_SCHEMA = T.StructType([
    T.StructField("tw_id", T.LongType()),
    T.StructField("tw_text", T.StringType()),
    T.StructField("tw_class", T.StringType()),
])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

FEED_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("consumer", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "statuses": STATUS_SCHEMA,
    "training_lines": TRAINING_LINE_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "stored_tweets": STORED_RESULT_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "feed_polls": FEED_POLL_SCHEMA,
}
