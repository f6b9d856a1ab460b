"""A feed whose finished rows move into an archive, hour by hour."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.config import list_dirs, make_dirs, move_path

VERSION = "version="


class ArchivedFeed:
    """Rows that are still to be delivered, and those that everyone has had.

    Each move writes its archived rows, partitioned by the hour of arrival, and
    then the rows that stay, as a new version of the live part.  Archived rows
    count from the moment that version appears, which is one rename.  So a
    reader finds every row in exactly one of the two places, and a move that
    breaks off changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _version(self) -> int:
        """The newest version of the live part; 0 before the first."""
        return max((int(d[len(VERSION):]) for d in list_dirs(self.spark, f"{self.root}/live") if d.startswith(VERSION)),
                   default=0)

    def _publish(self, rows: DataFrame, version: int) -> None:
        """Make ``rows`` the live part.  The folder of its versions exists
        before, so that a rename cannot be taken for a move into it."""
        saved = f"{self.root}/saving/{version}-{uuid.uuid4().hex}"
        rows.write.parquet(saved)
        make_dirs(self.spark, f"{self.root}/live")
        move_path(self.spark, saved, f"{self.root}/live/{VERSION}{version}")

    def create_if_absent(self, rows: DataFrame) -> "ArchivedFeed":
        """Start with ``rows`` as the live part, unless the feed exists."""
        if not self._version():
            self._publish(rows.select(*self.schema.names), 1)
        return self

    def live(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/live/{VERSION}{self._version()}")

    def archived(self) -> DataFrame:
        """All archived rows, with the ``hour`` they arrived in."""
        schema = T.StructType([*self.schema.fields, T.StructField("hour", T.TimestampType())])
        moves = [f"{self.root}/archive/{d}" for n, d in self._moves() if n <= self._version()]
        if not moves:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(path) for path in moves]
        return reduce(DataFrame.unionByName, parts)

    def _moves(self) -> list[tuple[int, str]]:
        """Each move's version and folder.  A move that broke off may have left
        a folder too; the last one written for a version is the one that counts."""
        found = {}
        for folder in list_dirs(self.spark, f"{self.root}/archive"):
            found[int(folder.split("-")[0])] = folder
        return sorted(found.items())

    def archive(self, done: Column) -> bool:
        """Move the live rows that are ``done``; returns whether there were any."""
        rows, version = self.live(), self._version() + 1
        if rows.where(done).isEmpty():
            return False
        rows.where(done).withColumn("hour", F.date_trunc("hour", "received_at")) \
            .write.partitionBy("hour").parquet(f"{self.root}/archive/{version}-{time.time_ns():020d}")
        self._publish(rows.where(~F.coalesce(done, F.lit(False))), version)
        return True
