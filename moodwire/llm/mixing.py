"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.common import WORD, materialize
from moodwire.operators.joins import join_spread

GROUP_ROWS = 512
FAN_IN = 64
SEED = 20_231


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """One row per source: source, source_size, n_docs and target.

    Sources in code-point order, null last, take the weights in turn and share
    the size of all documents by them.  No target exceeds ``most`` times its
    source's size; what is over is shared among the others by weight until
    none is above.  The table has one row per source, so its ordering windows
    handle sources, never documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights))) \
                      .withColumn("cap", most * F.col("source_size"))
    # From the source that meets its cap first: once one stays below, all later ones do.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    share = weighted.withColumn("level", left / F.sum("weight").over(after)) \
                    .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
    # The first open source has the right level; those after it compute a lower one.
    level = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), level * F.col("weight")).otherwise(F.col("cap"))
    return share.select("source", "source_size", "n_docs", target.alias("target"))


ROUNDED = ("doc_id long, source string, source_size long, target double, size long, whole long, "
           "part double, dealt long, open boolean")


def pivot_groups(level: int):
    """Round the fractional copies (``part``) of each group's documents until
    at most one stays fractional, marked ``open``.

    Two open documents trade words: one gains what the other loses, until one
    of them is whole.  The direction is drawn so that each document's expected
    copies stay what they were, while the group's words never change.  Rows
    come sorted by group and falling size, so a small document is left over.
    """
    names = [c.split()[0] for c in ROUNDED.split(", ")]

    def rounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, None
        for batch in batches:
            done = []
            for row_group, *row in batch[["group", *names]].itertuples(index=False, name=None):
                if row_group != group:
                    if held:
                        done.append(held)
                    group, held = row_group, None
                    rng = np.random.default_rng([SEED, level, group & (2 ** 63 - 1)])
                size, part = row[4], row[6]
                if size == 0 or min(part, 1 - part) < 1e-9:
                    done.append([*row[:6], round(part), row[7], False])
                    continue
                row[8] = True
                if not held:
                    held = row
                    continue
                up = min((1 - held[6]) * held[4], part * size)
                down = min(held[6] * held[4], (1 - part) * size)
                moved = up if rng.random() * (up + down) < down else -down
                held[6] += moved / held[4]
                row[6] -= moved / size
                still = []
                for one in (held, row):
                    if min(one[6], 1 - one[6]) < 1e-9:
                        done.append([*one[:6], round(one[6]), one[7], False])
                    else:
                        still.append(one)
                held = still[0] if still else None
            yield pd.DataFrame(done, columns=names)
        if held:
            yield pd.DataFrame([held], columns=names)
    return rounds


def copies_to_take(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document: the rows of ``sizes`` (doc_id,
    source, size) with source_size, target and copies.

    A document is due target / source_size copies.  The whole part is certain.
    The fraction is rounded by :func:`pivot_groups` in groups of bounded size;
    the documents that groups leave open meet in a tree of groups until one
    per source is left.  It goes to the nearest whole number, so a source's
    words miss their target by half a document at most.  Groups follow from
    ids and counts alone, so reruns agree on any cluster.
    """
    targets = materialize(source_targets(sizes, weights, most), "source-targets")
    largest = targets.agg(F.max("n_docs")).first()[0] or 1
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (join_spread(sizes, targets, ["source"], "doc_id")
            .withColumn("whole", F.floor(due)).withColumn("part", due - F.floor(due))
            .withColumn("dealt", F.xxhash64("doc_id", F.lit(SEED))).withColumn("open", F.lit(True))
            .withColumn("branch", F.pmod("dealt", F.ceil(F.col("n_docs") / GROUP_ROWS))))
    branches, level, rounded = -(-largest // GROUP_ROWS), 0, []
    while True:
        group = F.xxhash64(F.col("source").isNull(), "source", "branch")
        after = materialize(
            rows.withColumn("group", group).repartition("group")
                .sortWithinPartitions("group", F.desc("size"), "dealt", "doc_id")
                .select("group", *[c.split()[0] for c in ROUNDED.split(", ")])
                .mapInPandas(pivot_groups(level), ROUNDED), f"copies-{level}")
        rounded.append(after.where(~F.col("open")))
        rows, level = after.where("open"), level + 1
        if branches == 1:
            break
        branches = -(-branches // FAN_IN)
        rows = rows.withColumn("branch", F.pmod("dealt", F.lit(branches)))
    rounded.append(rows.withColumn("part", F.round("part")))
    out = rounded[0]
    for more in rounded[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words (null text: 0).  Rows that
    share an id and a source are one document with their words together."""
    words = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(WORD)))
    return docs.select("doc_id", "source", words.cast("long").alias("size")) \
               .groupBy("doc_id", "source").agg(F.sum("size").alias("size"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, maybe never.

    The columns are those of ``docs``, which needs doc_id, source and text.
    Rows that share an id and a source are taken equally often, null ids and
    sources included.  An empty table gives an empty table.
    """
    taken = copies_to_take(document_sizes(docs), weights, most).where("copies > 0") \
        .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("_row"))
    match = F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & F.col("_row.source").eqNullSafe(F.col("_source"))
    return rows.join(taken, match).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))) \
               .select("_row.*")
