"""Authors who repeat a text, over a made-up table of posts."""

from collections import defaultdict
from datetime import datetime, timedelta

from moodwire.plans import posts
from moodwire.schemas import STATUS_SCHEMA


def test_repeated_texts_match_a_recount(spark, scratch_dir):
    start, rows = datetime(2024, 5, 1), []

    def post(user, text, times=1, copies=1):
        for _ in range(times):
            status, at = len(rows), start + timedelta(minutes=37 * len(rows) % 101)
            rows.extend([(status, at, at, user, "en", text, [], None)] * copies)

    for user in (1, 2, None):
        post(user, "buy now", 6)
        post(user, "Buy now", 4)
        post(user, "", 5)
        post(user, None, 7)
    post(3, "buy now", 4, copies=3)  # many rows, but too few posts
    post(4, "buy now", 5, copies=2)
    for n in range(50):
        post(5, f"text {n}")
    spark.createDataFrame(rows, STATUS_SCHEMA).write.parquet(f"{scratch_dir}/statuses.parquet")

    seen = defaultdict(dict)
    for status, at, _, user, _, text, *_ in rows:
        if text is not None:
            seen[user, text][status] = at
    expected = {(*key, len(found), min(found.values()), max(found.values()))
                for key, found in seen.items() if len(found) >= 5}
    assert len(expected) == 7
    found = posts.canned_text_authors(spark, scratch_dir)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == 7
    # Texts posted once are left out before anything is shuffled.
    plan = posts.canned_text_authors(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "hashpartitioning" not in plan.split("LeftSemi")[1]

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)  # as with more repeated texts than a broadcast may hold
    try:
        assert {tuple(r) for r in posts.canned_text_authors(spark, scratch_dir).collect()} == expected
    finally:
        spark.conf.unset(threshold)
