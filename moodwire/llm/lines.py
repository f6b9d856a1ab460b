"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import SPACES, ascii_lower, materialize


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each line found in ``min_docs`` documents or more, except in the
    document with the largest id that holds it.

    Lines are compared without the white space at their ends and without
    regard to the case of A-Z; keys under ``min_chars`` code points always
    stay.  The result has every column of ``docs``, the shortened text, and
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of
    the same names.

    A null text counts as one empty line and stays null.  Rows that share an
    id are one document; a null id is a document of its own, smaller than any
    other.  Repeated rows are all kept and all treated alike.  An empty table
    gives an empty table.

    Only line hashes are shuffled to find the shared lines.  The texts move
    once, to meet the positions of their dropped lines.
    """
    base = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.col(text_col).alias("body"),
                       F.xxhash64(text_col).alias("version"))
    key = ascii_lower(F.btrim(F.col("line"), F.lit(SPACES)))
    lines = materialize(
        base.select("doc", "version", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
            .select("doc", "version", "pos", key.alias("key"))
            .where(F.char_length("key") >= min_chars)
            # Two differently seeded 64-bit hashes: no two lines meet by chance.
            .select("doc", "version", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")), "line-hashes")
    shared = materialize(
        lines.select("h1", "h2", "doc").distinct()
             .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
             .where(F.col("docs") >= min_docs).drop("docs"), "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"])
               .where(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc").alias("from_doc"), F.col("version").alias("from_version"))
               .agg(F.sort_array(F.collect_set("pos")).alias("cut")))
    matched = base.join(dropped, F.col("doc").eqNullSafe(F.col("from_doc"))
                        & (F.col("version") == F.col("from_version")), "left")
    # The kept lines are the runs between neighbouring dropped positions.
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(cut)), i ->
        slice(split(body, '\n'),
              if(i = 0, 1, get(cut, i - 1) + 2),
              if(i = size(cut), size(split(body, '\n')), get(cut, i)) - if(i = 0, 0, get(cut, i - 1) + 1)))), '\n')""")
    added = {text_col: F.when(F.col("cut").isNull(), F.col("body")).otherwise(kept),
             "n_lines": F.when(F.col("body").isNull(), 1).otherwise(F.size(F.split("body", "\n"))).cast("long"),
             "n_dropped": F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).cast("long")}
    names = [*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns]]
    return matched.select(*[added[c].alias(c) if c in added else F.col("row").getField(c).alias(c) for c in names])
