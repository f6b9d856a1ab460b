"""Batch readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.config import work_dir
from moodwire.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema avoids a footer-inference pass over every file and
    keeps column types stable when files are added; Parquet still prunes
    columns and pushes filters into the scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def store_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it back, so
    that nothing before it runs twice and joins can split its hot keys."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
