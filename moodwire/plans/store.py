"""Jobs over the result store: reads, keyed upserts, merges, paging and
JSON export."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.config import work_dir
from moodwire.functions.labels import class_tag as tag_of
from moodwire.functions.text import clean_text as cleaned
from moodwire.operators import store as st
from moodwire.operators import topic
from moodwire.operators.model import predict
from moodwire.plans.common import sentiment_model, table
from moodwire.plans.posts import topic_posts
from moodwire.records import Record
from moodwire.schemas import STORED_RESULT_SCHEMA

SCORED_POST_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("created_sec", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

# The store kept with the creation second as its key, as the original
# result table was; its order columns decide which post of a second wins.
SECOND_KEYED_SCHEMA = T.StructType(STORED_RESULT_SCHEMA.fields + [
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status_id", T.LongType()),
])


def stored_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stored_tweets")


def results_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored result, values unchanged.  The stored table holds one
    write per key; a store kept as a log is read through
    ``KeyedStore.read``, which resolves each key to its latest write."""
    return stored_results(spark, base_dir).select("tw_id", "tw_text", "tw_class")


def class_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The display tag of each stored result's class."""
    return stored_results(spark, base_dir).select("tw_id", "tw_class", tag_of("tw_class").alias("tag"))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored texts with line breaks, tabs and form feeds turned into spaces."""
    return stored_results(spark, base_dir).select("tw_id", cleaned("tw_text").alias("text"))


def store_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored results per class, with the class's display tag."""
    return stored_results(spark, base_dir).groupBy("tw_class").agg(F.count("*").alias("results")) \
        .withColumn("tag", tag_of("tw_class"))


def serve_first_n(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first n stored results in key order."""
    return st.first_n(results_scan(spark, base_dir), n)


def serve_results_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 50) -> DataFrame:
    """One page of stored results in key order."""
    return st.page(results_scan(spark, base_dir), page, size)


def json_records(df: DataFrame, id_col: str, text_col: str, pred_col: str) -> DataFrame:
    """Add ``json``: an object with fields id, text and pred, nulls written
    as JSON null rather than left out."""
    obj = F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(pred_col).alias("pred"))
    return df.withColumn("json", F.to_json(obj, {"ignoreNullFields": "false"}))


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write the ``json`` column as a folder of JSON-lines text files."""
    df.select("json").write.mode("errorifexists").text(path)
    return path


def export_results_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored results as cleaned JSON records, written to a folder of JSON
    lines and returned as a table."""
    rows = stored_results(spark, base_dir).select(
        "tw_id", cleaned("tw_text").alias("text"), F.col("tw_class").alias("pred"))
    out = json_records(rows, "tw_id", "text", "pred")
    write_json_lines(out, out_dir or f"{work_dir(spark, 'export-results')}/json")
    return out


def scored_topic_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept topic row, scored, with the columns of the result store."""
    posts = topic_posts(spark, base_dir).select(
        "status_id", "created_at", "received_at", topic.created_second().alias("created_sec"), "text")
    return predict(sentiment_model(spark, base_dir), posts)


def results_upsert_by_status(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the scored topic posts into a result table keyed by status_id,
    created if absent, and return the resolved table.  Posts stored by earlier
    runs stay unless their key is written again; the same rows written twice
    change nothing."""
    store = st.KeyedStore(spark, store_dir or work_dir(spark, "results-by-status"),
                          SCORED_POST_SCHEMA, ["status_id"], ["received_at", "created_at"])
    store.upsert(scored_topic_rows(spark, base_dir))
    return store.read().select("status_id", "created_at", "created_sec", "text", "sentiment")


def latest_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """One survivor per creation second among topic posts: the row with
    the greatest (created_at, status_id), as a store keyed by the second
    keeps it."""
    posts = topic_posts(spark, base_dir).select(
        topic.created_second().alias("tw_id"), "created_at", "status_id", "text")
    return st.latest_per_key(posts, ["tw_id"], ["created_at", "status_id"], ["status_id", "text"])


HOURLY_SCHEMA = T.StructType(STORED_RESULT_SCHEMA.fields + [
    T.StructField("run", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status_id", T.LongType()),
])


def hourly_store(spark: SparkSession, path: str) -> st.KeyedStore:
    """Results keyed by creation second.  The latest hour wins, and within it
    the latest post, in whatever order the hours are loaded."""
    return st.KeyedStore(spark, f"{path}/results", HOURLY_SCHEMA, ["tw_id"], ["run", "created_at", "status_id"],
                         newest_write_wins=False)


def load_due_hours(spark: SparkSession, path: str, posts: DataFrame, model: PipelineModel) -> list[int]:
    """Load the topic posts of each hour of arrival that has posts not loaded
    yet, and return these hours, counted from 1970.

    A record keeps how many posts of each hour were loaded and the newest
    arrival among them.  An hour that was loaded before it was over, or that
    got posts later, differs from its record and is loaded again as a whole;
    the others are left alone.  The record is written last, so a run that fails
    is repeated, which changes nothing that is right already.
    """
    hour, progress = F.floor(F.unix_seconds("received_at") / 3600), Record(spark, f"{path}/progress")
    kept = topic.topic_filter(posts).withColumn("hour", hour)
    # One row per hour, so the lists stay short.
    state = {str(r.hour): [r.posts, r.newest] for r in kept.groupBy("hour").agg(
        F.count("*").alias("posts"), F.max(F.unix_micros("received_at")).alias("newest")).collect()}
    loaded = progress.read({})
    due = sorted(int(h) for h, facts in state.items() if loaded.get(h) != facts)
    if due:
        winners = st.latest_per_key(kept.where(F.col("hour").isin(due)).withColumn("tw_id", topic.created_second()),
                                    ["hour", "tw_id"], ["created_at", "status_id"], ["created_at", "status_id", "text"])
        rows = predict(model, winners.withColumnRenamed("text", "tw_text"), text_col="tw_text", out_col="tw_class")
        hourly_store(spark, path).upsert(rows.withColumn("run", F.timestamp_seconds(F.col("hour") * 3600)))
        progress.write(loaded | {str(h): state[str(h)] for h in due})
    return due


def load_results_hourly(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load all topic posts into the result store, one run per hour of arrival,
    and return the store with how many hours wrote each key and the last of them.

    The stored results are loaded first, when the store is created.  Hours
    loaded before take no work, and posts that came in later are added.
    """
    path = store_dir or work_dir(spark, "hourly-results")
    store = hourly_store(spark, path)
    if not store.has_write(st.write_id_for(1)):
        nothing = [F.lit(None).alias(name) for name in ("run", "created_at", "status_id")]
        store.upsert(stored_results(spark, base_dir).select("*", *nothing), st.write_id_for(1))
    load_due_hours(spark, path, table(spark, base_dir, "statuses"), sentiment_model(spark, base_dir))
    return store.log().groupBy("tw_id").agg(
        F.max_by(F.struct("tw_text", "tw_class"), F.struct("run", "created_at", "status_id", st.WRITE_ID)).alias("_last"),
        F.count_distinct("run").alias("writes"), F.max("run").alias("last_run")) \
        .select("tw_id", "_last.tw_text", "_last.tw_class", "writes", "last_run")


def merge_scored_results(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert newly scored topic posts into the existing result store keyed
    by creation second; new rows replace stored ones, the greatest
    (created_at, status_id) winning among new rows.  The stored table is
    loaded when the store is created; later runs merge into what is there."""
    store = st.KeyedStore(spark, store_dir or work_dir(spark, "merge-results"),
                          SECOND_KEYED_SCHEMA, ["tw_id"], ["created_at", "status_id"])
    first_write = st.write_id_for(1)
    if not store.has_write(first_write):
        store.upsert(stored_results(spark, base_dir).select(
            "tw_id", "tw_text", "tw_class", F.lit(None).cast("timestamp").alias("created_at"),
            F.lit(None).cast("long").alias("status_id")), first_write)
    new_rows = scored_topic_rows(spark, base_dir).select(
        F.col("created_sec").alias("tw_id"), F.col("text").alias("tw_text"),
        F.col("sentiment").alias("tw_class"), "created_at", "status_id")
    store.upsert(new_rows)
    return store.read().select("tw_id", "tw_text", "tw_class")
