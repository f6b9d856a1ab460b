"""Post selection: language, hashtag, keyword and topic filters, and the
projection of a post to its creation second and text.

The predicates are plain Column expressions so that one definition serves
batch reads, streams and SQL views; the equality on ``lang`` reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import space_pieces, tokens

# The topic of the live view: English posts tagged 'usa' or naming 'trump'.
DEFAULT_LANG = "en"
DEFAULT_TAG = "usa"
DEFAULT_WORD = "trump"


def language_match(lang: str = DEFAULT_LANG) -> Column:
    """True when ``lang`` equals the parameter exactly (case and suffix
    count; null never matches)."""
    return F.coalesce(F.col("lang") == F.lit(lang), F.lit(False))


def hashtag_match(tag: str = DEFAULT_TAG) -> Column:
    """True when some hashtag entity, lower-cased, equals the tag.  Only the
    entity array counts; null arrays and null elements match nothing."""
    wanted = tag.lower()
    return F.coalesce(F.exists("hashtags", lambda h: F.lower(h) == F.lit(wanted)), F.lit(False))


def keyword_match(word: str = DEFAULT_WORD) -> Column:
    """True when some piece of the text split on the space character only,
    lower-cased, equals the keyword.  'trump,', '#trump' and a keyword after
    a line break do not match; null text matches nothing."""
    wanted = word.lower()
    return F.coalesce(F.array_contains(space_pieces("text"), F.lit(wanted)), F.lit(False))


def token_match(word: str = DEFAULT_WORD) -> Column:
    """True when some white-space token of the text (as the classifier's
    tokenizer splits it) equals the keyword."""
    return F.coalesce(F.array_contains(tokens("text"), F.lit(word.lower())), F.lit(False))


def topic_match(lang: str = DEFAULT_LANG, tag: str = DEFAULT_TAG, word: str = DEFAULT_WORD) -> Column:
    """Language AND (hashtag OR keyword); a row passing both tests counts once."""
    return language_match(lang) & (hashtag_match(tag) | keyword_match(word))


def topic_only_match(tag: str = DEFAULT_TAG, word: str = DEFAULT_WORD) -> Column:
    """The topic test without the language test."""
    return hashtag_match(tag) | keyword_match(word)


def language_filter(posts: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    return posts.where(F.col("lang") == F.lit(lang))


def hashtag_filter(posts: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    return posts.where(hashtag_match(tag))


def keyword_filter(posts: DataFrame, word: str = DEFAULT_WORD) -> DataFrame:
    return posts.where(keyword_match(word))


def topic_filter(posts: DataFrame, lang: str = DEFAULT_LANG, tag: str = DEFAULT_TAG,
                 word: str = DEFAULT_WORD) -> DataFrame:
    """Keep posts of one language that carry the topic hashtag or keyword.

    The language equality is written as its own conjunct so that Catalyst
    pushes it into the Parquet scan; the array tests run in the same
    code-generated stage right after it.
    """
    return posts.where(F.col("lang") == F.lit(lang)).where(hashtag_match(tag) | keyword_match(word))


def created_second(ts: str | Column = "created_at") -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def post_projection(posts: DataFrame) -> DataFrame:
    """Reduce a post to its creation second and text, keeping its id and
    times; the text is passed through unchanged."""
    return posts.select("status_id", "received_at", "created_at",
                        created_second().alias("created_sec"), "text")
