"""Text expressions: tokens, keyword pieces and export clean-up.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters the tokenizer splits at: space, tab, line feed,
# vertical tab, form feed and carriage return (Java's \s without Unicode
# flags).  Other Unicode spaces, such as the no-break space, do not split.
WHITE_SPACE_CHARS = " \t\n\u000b\f\r"
WHITE_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Lower-case a text and split it at each white-space character.

    Mirrors ``pyspark.ml.feature.Tokenizer``: leading and interior empty
    tokens stay, trailing ones are dropped, an empty text gives one empty
    token and a text of white space only gives none.  Null gives null.
    """
    low = F.lower(_col(text))
    body = F.rtrim(low, F.lit(WHITE_SPACE_CHARS))
    return (F.when(low == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, WHITE_SPACE_CLASS)))


def space_pieces(text: str | Column) -> Column:
    """The lower-cased text split on the space character only."""
    return F.split(F.lower(_col(text)), " ")


def clean_text(text: str | Column) -> Column:
    """Replace each CR LF pair, then each remaining tab, line feed, carriage
    return or form feed, by one space.  Nothing else changes; null stays
    null, and cleaning twice equals cleaning once."""
    return F.regexp_replace(_col(text), "\\r\\n|[\\t\\n\\r\\f]", " ")
