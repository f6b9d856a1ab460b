"""The result store: a keyed table kept as an append-only Parquet log.

Parquet has no MERGE, so an upsert appends the new rows as one *write*
(a folder ``log/write_id=<id>``) and readers resolve each key to its latest
row: the greatest ``(write_id, *order_cols)``.  This gives the store's
guarantees without rewriting files that readers may be scanning:

* create if absent: the log folder and its schema are made on first use;
* last write wins per key;
* idempotent writes: a write id that was committed before is skipped, so
  replaying a streaming micro-batch changes nothing, while a new run takes
  an id of its own and adds or replaces rows by key;
* two writers at once: no two of them can share an id, so both writes are
  kept, and the greater id wins where they hold the same key;
* whole writes: each attempt has a folder of its own, and readers see only
  the one that was completed, so a failed write neither shows nor doubles;
* compaction writes the resolved table as a new base folder; later reads
  take the newest base plus only the writes it does not hold, and nothing is
  ever rewritten in place or deleted.

Resolution is a ``groupBy(key)`` with ``max_by``, which combines map-side,
so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.config import list_dirs, make_dirs, path_exists
from moodwire.operators.ordering import sequence_numbers
from moodwire.records import Record

WRITE_ID = "write_id"
ATTEMPT = "attempt"


def write_id_for(n: int) -> str:
    """A sortable write id for the n-th write (n >= 1); id 0 is the empty
    write that creates the store."""
    return f"{n:020d}"


def batch_write_id(batch_id: int) -> str:
    """The write id of a streaming micro-batch (batch ids start at 0)."""
    return write_id_for(batch_id + 1)


class KeyedStore:
    """A table keyed by ``key_cols`` whose latest row per key is its value."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key_cols: list[str], order_cols: list[str] | None = None, newest_write_wins: bool = True):
        """``order_cols`` decide between rows of one write, and between all
        rows of a key if ``newest_write_wins`` is off.  Then writes may come in
        any order and lead to the same table."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key_cols = list(key_cols)
        self.order_cols = list(order_cols or [])
        self.newest_write_wins = newest_write_wins

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def _write_path(self, write_id: str) -> str:
        return f"{self.log_path}/{WRITE_ID}={write_id}"

    def create_if_absent(self) -> "KeyedStore":
        """Create the store with its schema and no rows, unless it exists."""
        if not self.has_write(write_id_for(0)):
            self._append(self.spark.createDataFrame([], self.schema), write_id_for(0))
        return self

    def _append(self, rows: DataFrame, write_id: str) -> None:
        rows.write.parquet(f"{self._write_path(write_id)}/{ATTEMPT}={uuid.uuid4().hex}")

    def _committed(self, write_id: str) -> str | None:
        """The folder of the first completed attempt at a write, if any."""
        path = self._write_path(write_id)
        return next((f"{path}/{d}" for d in list_dirs(self.spark, path)
                     if path_exists(self.spark, f"{path}/{d}/_SUCCESS")), None)

    def has_write(self, write_id: str) -> bool:
        return self._committed(write_id) is not None

    def _write_ids(self, after: str | None = None, upto: str | None = None) -> list[str]:
        """Ids of the writes begun after ``after`` and up to ``upto``."""
        prefix = f"{WRITE_ID}="
        ids = [d[len(prefix):] for d in list_dirs(self.spark, self.log_path) if d.startswith(prefix)]
        return [i for i in ids if (after is None or i > after) and (upto is None or i <= upto)]

    def _claim_write_id(self) -> str:
        """A new id above those of all writes begun so far.

        Its folder is made at once.  A compaction that starts later sees it as
        open; one that started before is seen here, and the next id is taken.
        """
        while True:
            newest = max((int(i[:20]) for i in self._write_ids()), default=0)
            write_id = f"{write_id_for(newest + 1)}-{uuid.uuid4().hex}"
            make_dirs(self.spark, self._write_path(write_id))
            if write_id > max(self._base_ids(), default=""):
                return write_id

    def upsert(self, rows: DataFrame, write_id: str | None = None, consume_on_skip: bool = False) -> bool:
        """Append ``rows`` as write ``write_id``, by default a new one, unless
        that write already committed.  Returns whether rows were written.
        With ``consume_on_skip`` a skipped write still runs ``rows`` through
        the no-op sink, which a replayed stateful micro-batch needs to commit
        its state.  A named write that was not begun before the store
        was compacted beyond it raises an error, since it would never be read."""
        self.create_if_absent()
        write_id = write_id or self._claim_write_id()
        if self.has_write(write_id):
            if consume_on_skip:
                rows.write.format("noop").mode("overwrite").save()
            return False
        base_id = self._latest_base()
        if base_id is not None and write_id <= base_id and write_id not in self._left_open(base_id):
            raise ValueError(f"write {write_id} comes after the store was compacted up to {base_id}")
        self._append(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]), write_id)
        return True

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    def _with_write_id(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(WRITE_ID, T.StringType())])

    def log(self, after: str | None = None, upto: str | None = None) -> DataFrame:
        """Every row ever written, with its write id, or only those of the
        writes after ``after`` and up to ``upto``."""
        return self._writes_between(after, upto)

    def written(self, *write_ids: str) -> DataFrame:
        """The rows of some committed writes."""
        return self.spark.read.schema(self.schema).parquet(*[self._committed(i) for i in write_ids])

    def newest_write(self) -> str | None:
        """The id of the newest committed write."""
        return next((i for i in reversed(self._write_ids()) if self.has_write(i)), None)

    def _base_ids(self) -> list[str]:
        prefix = f"{WRITE_ID}="
        return [d[len(prefix):] for d in list_dirs(self.spark, self.base_path) if d.startswith(prefix)]

    def _latest_base(self) -> str | None:
        done = [i for i in self._base_ids() if path_exists(self.spark, f"{self.base_path}/{WRITE_ID}={i}/_SUCCESS")]
        return max(done, default=None)

    def _left_open(self, base_id: str) -> list[str]:
        """Writes up to ``base_id`` that were not committed when it was made."""
        return Record(self.spark, f"{self.path}/open/{base_id}").read([])

    def _resolve(self, rows: DataFrame) -> DataFrame:
        cols, order = [f.name for f in self.schema.fields], [F.col(c) for c in self.order_cols]
        order = F.struct(F.col(WRITE_ID), *order) if self.newest_write_wins else F.struct(*order, F.col(WRITE_ID))
        latest = (rows.groupBy(*self.key_cols)
                  .agg(F.max_by(F.struct(*[F.col(c) for c in cols + [WRITE_ID]]), order).alias("_row")))
        return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols + [WRITE_ID]])

    def _base(self, base_id: str) -> DataFrame:
        return self.spark.read.schema(self._with_write_id()).parquet(
            f"{self.base_path}/{WRITE_ID}={base_id}")

    def _writes_between(self, after: str | None, upto: str | None = None) -> DataFrame:
        """Rows of the completed writes after ``after`` and up to ``upto``."""
        return self.rows_of(self._write_ids(after, upto))

    def rows_of(self, write_ids: list[str]) -> DataFrame:
        """Rows of some writes, as far as they are completed.  Only the folders
        of these writes are opened."""
        paths = [path for i in write_ids if (path := self._committed(i))]
        if not paths:
            return self.spark.createDataFrame([], self._with_write_id())
        return self.spark.read.schema(self._with_write_id()).option("basePath", self.log_path).parquet(*paths) \
                   .select(*self._with_write_id().names)

    def _resolved(self, upto: str | None = None) -> DataFrame:
        """The latest row of every key, with its write id, counting the
        writes up to ``upto`` (all writes when None).

        The newest base already holds one row per key.  Only the writes it does
        not hold are resolved by a shuffle; base rows are kept when no such
        write has their key, by an anti-join against those writes' keys.  These
        are few when the base is recent, and then AQE can broadcast them and
        need not shuffle the base.  Where a base row may win against a write,
        those of the same keys are resolved along with it.
        """
        base_id = self._latest_base()
        if base_id is not None and upto is not None and base_id > upto:
            base_id = None
        if base_id is None:
            return self._resolve(self._writes_between(None, upto))
        late = [i for i in self._left_open(base_id) if self._committed(i)]
        later, base = self.rows_of(late + self._write_ids(base_id, upto)), self._base(base_id)
        keys = later.select(*[F.col(k).alias(f"_later_{k}") for k in self.key_cols]).distinct()
        same_key = [F.col(k).eqNullSafe(F.col(f"_later_{k}")) for k in self.key_cols]
        if late or not self.newest_write_wins:
            later = later.unionByName(base.join(keys, same_key, "left_semi"))
        return base.join(keys, same_key, "left_anti").unionByName(self._resolve(later))

    def read(self) -> DataFrame:
        """The latest row of every key."""
        return self._resolved().drop(WRITE_ID)

    def compact(self) -> str | None:
        """Write the resolved table up to the newest committed write as a new
        base, so later reads skip the log folders it covers.  Nothing is
        deleted; compacting twice at the same write adds nothing.  Returns
        the write id the base covers."""
        upto = self.newest_write()
        if upto is None:
            return None
        target = f"{self.base_path}/{WRITE_ID}={upto}"
        if not path_exists(self.spark, f"{target}/_SUCCESS"):
            base_id = self._latest_base()
            before = self._left_open(base_id) if base_id else []
            make_dirs(self.spark, target)  # from here on no new write takes an id up to this one
            Record(self.spark, f"{self.path}/open/{upto}").write(
                [i for i in before + self._write_ids(base_id, upto) if not self.has_write(i)])
            self._resolved(upto).write.mode("append").parquet(target)
        return upto


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str],
                   value_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` for each key (map-side
    combined ``max_by``), with ``value_cols``."""
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in value_cols])
    return (df.groupBy(*key_cols).agg(F.max_by(payload, order).alias("_row"))
            .select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in value_cols]))


def first_n(results: DataFrame, n: int, key: str = "tw_id") -> DataFrame:
    """The ``n`` rows with the smallest key (a top-n sort, planned as
    ``TakeOrderedAndProject``: each task keeps only its n best rows)."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return results.orderBy(key).limit(n)


# A page sorts the rows of its key range, about this many at most.
RANGE_ROWS = 100_000
KEY_RANGES = 10_000


def _range_of(results: DataFrame, key: str, low: int, high: int, position: int, earlier: int, rows: int,
              range_rows: int) -> tuple[int, int, int]:
    """A range of keys that holds ``position`` and at most ``range_rows`` rows,
    with the number of rows before it.  ``low`` to ``high`` holds ``rows`` rows."""
    while rows > range_rows and low < high:
        width = (high - low) // KEY_RANGES + 1
        for part in results.where(F.col(key).between(low, high)) \
                .groupBy(F.expr(f"(`{key}` - {low}) div {width}").alias("range")).count().orderBy("range").collect():
            rows = part["count"]
            if earlier + rows >= position:
                low, high = low + part["range"] * width, min(high, low + (part["range"] + 1) * width - 1)
                break
            earlier += rows
    return low, high, earlier


def page(results: DataFrame, page_no: int, size: int, key: str = "tw_id", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Rows at positions (page-1)*size+1 .. page*size in key order, with
    their 1-based ``position``.  The key must be a unique whole number; rows
    without one come first.

    Rows are counted by ranges of keys, and the ranges that hold the ends of
    the page are divided until they have at most ``range_rows`` rows.  So
    whichever page is asked for, only its own part of the store is read in full
    and sorted.
    """
    if page_no < 1 or size < 0:
        raise ValueError("page starts at 1 and size must not be negative")
    first, last = (page_no - 1) * size + 1, page_no * size
    cols = [c for c in results.columns if c != key]
    low, high, rows, total = results.agg(F.min(key), F.max(key), F.count(key), F.count("*")).first()
    without, last = total - rows, min(last, total)
    within, earlier = F.lit(False), 0
    if first <= last and last > without:
        bounds = lambda position: _range_of(results, key, low, high, position, without, rows, range_rows)
        start, _, earlier = bounds(max(first, without + 1))
        within = F.col(key).between(start, bounds(last)[1])
    if first <= min(last, without):
        within, earlier = within | F.col(key).isNull(), 0
    numbered = sequence_numbers(results.where(within), [key], carry_cols=cols, out_col="position") \
        .withColumn("position", F.col("position") + earlier)
    return numbered.where(F.col("position").between(first, last)).select("position", key, *cols)
