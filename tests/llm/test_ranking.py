"""Ranked search against SQL over whole tables and against brute force.

The small documents and items here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from moodwire.llm.queries import RANKED_DOCUMENTS_SQL, ranked_documents
from moodwire.llm.ranking import rank_documents
from tests.conftest import data_root

DOCS, ITEMS = "doc_id long, text string, rank int", "item_id long, text string, score long"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, held in counts:
            discount = 25 + 75 * held.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                        * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * discount)) for t in terms(text) if t in held)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_matches_sql(spark, folder):
    con, base = duckdb.connect(), f"{data_root()}/{folder}"
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    assert sorted(map(tuple, ranked_documents(spark, base).collect())) == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_blocks_ties_and_odd_rows(spark):
    rng = random.Random(5)
    words = ["the", "The", "Élan", "élan", "x1", "rain", "sun", "moon", "a_b", "one,two", "\x00nul", "日本", "tide"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(60)]
    docs += [(100 + i, "rain rain moon") for i in range(30)] + [(7, None), (8, ""), (None, "tide tide tide"), (2 ** 60, "sun")] * 2
    docs.append((500, "word " * 300_000 + "tide"))
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(12)] + [(50, None), (51, "nowhere")]
    rows = spark.createDataFrame([(i, t, 3) for i, t in docs], DOCS).repartition(5)
    asked = spark.createDataFrame([(i, t, 4) for i, t in items * 2], ITEMS)
    expected = brute_force(docs, items)
    assert sorted(map(tuple, rank_documents(rows, asked).collect())) == expected
    # Many small blocks of items give the same ranking as one.
    assert sorted(map(tuple, rank_documents(rows, asked, block_bytes=40).collect())) == expected


def test_no_documents_or_no_items(spark):
    docs, items = spark.createDataFrame([(1, "sun", 0)], DOCS), spark.createDataFrame([(1, "sun", 0)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).count() == 1
