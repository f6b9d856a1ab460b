"""Helpers the operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.config import work_dir

# The white space that separates words: space and the controls \x09 to \x0D.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SLICE = 1 << 20            # bytes of a text split into words at a time


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, nothing
    upstream runs twice, and joins see plain tables, which adaptive execution
    can broadcast or split by their measured size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only.  Pure ASCII text takes the faster ``lower``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
            .otherwise(F.translate(text, upper, upper.lower()))


def hashed_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones on every run, chosen by a hash of ``key``.

    About twice as many pass the first filter, so no task sends more than its
    share to the driver, however many tasks there are.
    """
    share = min(1.0, (2 * n + 100) / max(1, rows.count()))
    order = F.xxhash64(key)
    return rows.where(F.pmod(order, F.lit(1 << 40)) < int(share * (1 << 40))).orderBy(order, key).limit(n)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, few at a time.  Spark sends up to 10,000 texts
    at once; a worker that makes Python objects of a slice stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def split_in_slices(data: bytes, size: int = SLICE) -> Iterator[list[bytes]]:
    """The words of a text whose only white space is the blank, in order, a
    bounded slice of it at a time."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + size)
        end = end if end >= 0 else len(data)
        yield data[at:end].split()
        at = end


def tally(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of some arrays, ascending, and how often they occur."""
    found = [np.unique(part, return_counts=True) for part in parts]
    if len(found) == 1:
        return found[0]
    values, which = np.unique(np.concatenate([np.empty(0, np.int64), *[v for v, _ in found]]), return_inverse=True)
    counts = np.concatenate([np.empty(0, np.int64), *[n for _, n in found]])
    return values, np.bincount(which, counts, len(values)).astype(np.int64)
