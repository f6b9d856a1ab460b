"""Quality measures against brute force, and the classifier on held-out rows.

The small documents here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from moodwire.llm.quality import quality_checks
from moodwire.sources.tables import read_table
from tests.conftest import data_root

DOCS, LABELS = "doc_id long, text string, kept string, n_words int", "doc_id long, quality int, toxic int"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_match_brute_force(spark):
    rng = random.Random(3)
    pieces = ["a", "b", "Ünï", "x#y", "**", "日本", " ", "  ", "\n", "\n\n", "\t", " ", "a b c", "\r\n", "\x0b", "word"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 300))) for _ in range(60)]
    texts += [None, "", " \n ", "a b a b a", "one two\none two\none two ", "z " * 700_000, " " * 1_000_000, texts[0]]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([], LABELS)
    out = quality_checks(docs.withColumn("at", F.monotonically_increasing_id()), labels).orderBy("at").collect()
    assert [tuple(row[m] for m in MEASURES) for row in out] == [brute_force(t) for t in texts]
    # Without labels the rules alone decide.
    assert all(row.good is None and row.kept == (not row.base_failed) for row in out)
    assert quality_checks(docs.limit(0), labels).count() == 0


def test_classifier_on_rows_it_was_not_fitted_on(spark):
    docs, labels = (read_table(spark, f"{data_root()}/sf0.1", name) for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2)) == 0
    known = labels.where(~held_out)
    rows = quality_checks(docs, known).join(labels.where(held_out), "doc_id")
    found = [(row.quality, row.kept) for row in rows.where("not base_failed and quality is not null").collect()]
    good, poor = [kept for quality, kept in found if quality], [kept for quality, kept in found if not quality]
    assert len(good) > 1000 and len(poor) > 100
    assert sum(good) >= 0.98 * len(good)
    assert sum(poor) <= 0.2 * len(poor)
