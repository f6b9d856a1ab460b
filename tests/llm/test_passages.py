"""Suffix sorting and passage removal against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from moodwire.llm import passages
from moodwire.llm.passages import remove_repeated_passages, repeated_windows
from moodwire.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(5)
    for _ in range(3000):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 16))] + [0]
        order = suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = [next(n for n in range(len(text)) if text[a + n] != text[b + n]) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, order) == [0, *shared]


def repeats_found(texts: list[bytes], length: int) -> set[tuple[int, int]]:
    """Text and offset of each window found to stand more than once."""
    group = pd.DataFrame({"anchor": 1, "region": range(len(texts)), "part": 0, "parts": 1, "body": texts})
    found = repeated_windows(length)(group)
    return {(row.region, at) for row in found.itertuples() for at in range(row.first, row.last + 1)}


def test_suffix_order_decides_what_repeats(monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["a", "ab", "abc", "b\n", "bc", "longer", ""], k=20)).encode() for _ in range(50)]
    texts = list(dict.fromkeys(t for t in texts if len(t) >= 12))
    seen = Counter(t[i:i + 12] for t in texts for i in range(len(t) - 11))
    expected = {(n, i) for n, t in enumerate(texts) for i in range(len(t) - 11) if seen[t[i:i + 12]] > 1}
    assert expected and repeats_found(texts, 12) == expected
    monkeypatch.setattr(passages, "suffix_array", lambda text: [len(text) - 1, *range(len(text) - 1)])
    assert repeats_found(texts, 12) != expected


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone), spans))
    return out


@pytest.mark.parametrize("group_regions", [2048, 2])
def test_removes_what_brute_force_removes(spark, group_regions):
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "be", "sea", "é", "deed\n", "eel  ", "offer", "garage"])
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(14) for _ in range(4)]
    texts = [prose(rng.randint(0, 20)) + rng.choice(shared)[rng.randint(0, 9):] + prose(rng.randint(0, 9))
             for _ in range(60)]
    # Made up: unbroken runs, a period, copies, null, empty and a text of one window.
    texts += ["x" * 90, "ab" * 45, "no blanks" * 9, texts[0], texts[0], None, "", shared[0][:40], "y" * 40]
    docs = spark.createDataFrame([(i, t, "kept?") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = remove_repeated_passages(docs, length=40, gram=12, group_regions=group_regions).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows] == brute_force(texts, 40)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
