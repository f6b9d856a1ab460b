"""Catching up with a backlog, hourly loads and the merged batch and live view."""

import itertools
import threading

import pytest
from pyspark.sql import functions as F
from moodwire.plans import common, posts, store
from tests.compare import spark_rows


def test_hourly_loads_equal_a_replay_row_by_row(spark, sf01, scratch_dir):
    got = store.load_results_hourly(spark, sf01, scratch_dir)
    table = {r.tw_id: (r.tw_text, r.tw_class, 0, None) for r in store.stored_results(spark, sf01).collect()}
    scored = store.scored_topic_rows(spark, sf01).withColumn(
        "hour", F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600))
    for r in scored.orderBy("hour", "created_at", "status_id").collect():
        _, _, writes, last = table.get(r.created_sec, (None, None, 0, None))
        table[r.created_sec] = (r.text, r.sentiment, writes + (last != r.hour), r.hour)
    assert {r.tw_id: tuple(r)[1:] for r in got.collect()} == table
    assert max(v[2] for v in table.values()) > 1
    again = store.load_results_hourly(spark, sf01, scratch_dir)
    assert {r.tw_id: tuple(r)[1:] for r in again.collect()} == table


def test_hours_loaded_too_early_are_completed(spark, sf01, scratch_dir):
    """Half of each hour first, then everything: the table equals one load."""
    from moodwire.plans.common import sentiment_model, table
    model, statuses = sentiment_model(spark, sf01), table(spark, sf01, "statuses")
    early = statuses.where(F.minute("received_at") < 30)
    rows = lambda path: spark_rows(store.hourly_store(spark, path).read().drop("write_id"))
    assert store.load_due_hours(spark, f"{scratch_dir}/two", early, model)
    halfway = rows(f"{scratch_dir}/two")
    due = store.load_due_hours(spark, f"{scratch_dir}/two", statuses, model)
    assert due and store.load_due_hours(spark, f"{scratch_dir}/two", statuses, model) == []
    assert set(store.load_due_hours(spark, f"{scratch_dir}/one", statuses, model)) >= set(due)
    assert rows(f"{scratch_dir}/two") == rows(f"{scratch_dir}/one") != halfway
