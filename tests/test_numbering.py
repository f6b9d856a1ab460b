"""Kept sequence numbers equal those of a full sort after every arrival."""

import random
from datetime import datetime, timedelta, timezone

from moodwire.operators.numbering import NumberedRows
from moodwire.schemas import STATUS_SCHEMA

ORDER = ["created_at", "status_id", "received_at"]
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_late_rows_copies_and_missing_times(spark, scratch_dir):
    rng, seen = random.Random(7), []
    numbers = NumberedRows(spark, scratch_dir, STATUS_SCHEMA, ORDER)
    assert numbers.update(spark.createDataFrame([], "created_at timestamp, status_id long, received_at timestamp")) == 0
    assert numbers.read().count() == 0
    late = [(START + timedelta(seconds=61), 5, START)]
    for new, slots in ((60, None), (40, None), (0, 0), (late * 3, 1), ([(None, 1, START)], 1)):
        if isinstance(new, int):
            new = [(START + timedelta(seconds=rng.randrange(1200)), rng.randrange(9), START) for _ in range(new)]
        seen += new
        rows = spark.createDataFrame(seen, "created_at timestamp, status_id long, received_at timestamp")
        changed = numbers.update(rows)
        assert slots is None or changed == slots
        expected = sorted((t.timestamp() if t else 0, i) for t, i, _ in seen)
        got = sorted((r.id, (r.created_at.astimezone().timestamp() if r.created_at else 0, r.status_id))
                     for r in numbers.read().collect())
        assert got == list(enumerate(expected, 1))
