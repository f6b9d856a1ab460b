"""The stop-word list: one word per line, taken as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased lines: the set of words token matching removes.
    No trimming, so 'but ' keeps its blank and the empty line is a word."""
    return stop_words.select(F.lower("word").alias("word")).where(F.col("word").isNotNull()).distinct()


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The list's distinct words as Python strings, in line order, for the
    model's ``StopWordsRemover`` parameter."""
    rows = stop_words.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("line_no").alias("line_no"))
    return [r.word for r in rows.orderBy("line_no", "word").collect()]


def lower_stop_words(words: list[str]) -> list[str]:
    """The distinct lower-cased words, as matching uses them."""
    return sorted({w.lower() for w in words})
