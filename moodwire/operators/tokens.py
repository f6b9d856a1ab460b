"""Token tables and hashed term counts.

Tokens follow the classifier's tokenizer exactly (see
``moodwire.functions.text.tokens``), and hash buckets are computed by the
classifier's own ``HashingTF`` so that the analysis tables and the model
can never disagree about which bucket a token lands in.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import tokens

NUM_FEATURES = 1000


def token_rows(df: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per token: the id columns, ``position`` (1-based) and ``token``.
    Null text gives no rows."""
    return df.select(*id_cols, F.posexplode(tokens(text_col)).alias("pos0", "token")) \
             .select(*id_cols, (F.col("pos0") + 1).cast("int").alias("position"), "token")


def marked_tokens(df: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per token: the id columns, ``token`` and ``first_here``, which is
    1 once per text and distinct token and 0 for its repeats.

    Summing ``first_here`` counts the texts that hold a token, so one grouping
    by token gives occurrences and texts without grouping by text first.
    """
    ordered = F.array_sort(tokens(text_col))
    before = F.concat(F.array(F.lit(None).cast("string")), ordered)
    pairs = F.arrays_zip(ordered.alias("token"), before.alias("before"))
    first_here = (~F.col("token").eqNullSafe(F.col("before"))).cast("int")
    return df.select(*id_cols, F.inline(pairs)).where("token is not null") \
             .select(*id_cols, "token", first_here.alias("first_here"))


def without_stop_words(token_df: DataFrame, lowered_stop_words: list[str]) -> DataFrame:
    """Drop tokens equal, ignoring case, to a stop word.  Tokens are already
    lower-case; the list is a small literal set evaluated as a hash lookup."""
    return token_df.where(~F.lower("token").isin(lowered_stop_words))


def removed_tokens(token_df: DataFrame, lowered_stop_words: list[str]) -> DataFrame:
    """Only the tokens a stop word removes."""
    return token_df.where(F.lower("token").isin(lowered_stop_words))


def vector_entries(df: DataFrame, vector: str, keep: list[str]) -> DataFrame:
    """One row per non-zero entry of an ML vector column: ``keep`` columns,
    ``bucket`` and ``count``.  The entries are read from the vector's
    storage form, so a sparse vector is never densified: type 0 is sparse
    with indices and values, type 1 dense with values only."""
    staged = df.select(*keep, F.unwrap_udt(vector).alias("_form"))
    f = F.col("_form")
    sparse = F.arrays_zip(f["indices"].alias("bucket"), f["values"].alias("count"))
    dense = F.filter(F.transform(f["values"], lambda x, k: F.struct(k.alias("bucket"), x.alias("count"))),
                     lambda e: e["count"] != 0)
    entries = F.when(f["type"] == 0, sparse).otherwise(dense)
    return staged.select(*keep, F.inline(entries)) \
                 .withColumn("bucket", F.col("bucket").cast("int")) \
                 .withColumn("count", F.col("count").cast("double"))


def token_buckets(distinct_tokens: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(token, bucket)`` for a table of tokens, using ``HashingTF`` (32-bit
    MurmurHash3 x86, seed 42, over UTF-8 bytes, non-negative remainder)."""
    tf = HashingTF(inputCol="_one_token", outputCol="_one_hot", numFeatures=num_features)
    hashed = tf.transform(distinct_tokens.select("*", F.array("token").alias("_one_token")))
    return vector_entries(hashed, "_one_hot", [c for c in distinct_tokens.columns]).drop("count")


def term_counts(df: DataFrame, id_cols: list[str], stop_words: list[str], text_col: str = "text",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """``id_cols, bucket, count``: each text's tokens left after stop-word
    removal, counted per hash bucket by the classifier's own feature stages.
    Each row is hashed where it lies; nothing is joined or shuffled.  Null
    text and texts with no remaining tokens give no rows."""
    from moodwire.operators.model import hashed_features
    feats = hashed_features(df.where(F.col(text_col).isNotNull()).select(*id_cols, text_col),
                            stop_words, text_col, num_features)
    return vector_entries(feats, "features", id_cols)
