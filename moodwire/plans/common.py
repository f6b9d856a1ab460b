"""Inputs shared by the jobs: tables, the stop-word list and the fitted model.

The model is fitted once per session and set of training inputs and then
reused by every job that scores text, just as a deployed service loads its
model once; jobs that must save or reload the model do so explicitly.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from moodwire.config import path_version
from moodwire.operators.model import fit_sentiment_model
from moodwire.sources.stop_words import stop_word_list
from moodwire.sources.tables import read_table, table_path
from moodwire.sources.training_csv import valid_examples

_lock = threading.Lock()
_models: dict[tuple, PipelineModel] = {}
_stop_words: dict[tuple, list[str]] = {}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _inputs_key(spark: SparkSession, base_dir: str, *names: str) -> tuple:
    """Identifies a session and the present files of some tables."""
    paths = [table_path(base_dir, name) for name in names]
    return (spark.sparkContext.applicationId, *[(path, path_version(spark, path)) for path in paths])


def stop_words(spark: SparkSession, base_dir: str) -> list[str]:
    key = _inputs_key(spark, base_dir, "stop_words")
    with _lock:
        if key not in _stop_words:
            _stop_words[key] = stop_word_list(table(spark, base_dir, "stop_words"))
        return _stop_words[key]


def train_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_examples(table(spark, base_dir, "training_lines"))


def sentiment_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The classifier fitted on every valid training line of ``base_dir``.

    Fitting reads its examples several times.  They stay on the executors' disks
    until it is done, so each line is parsed once.
    """
    key = _inputs_key(spark, base_dir, "training_lines", "stop_words")
    with _lock:
        model = _models.get(key)
    if model is None:
        examples = train_examples(spark, base_dir).persist(StorageLevel.DISK_ONLY)
        try:
            model = fit_sentiment_model(examples, stop_words(spark, base_dir))
        finally:
            examples.unpersist()
        with _lock:
            _models[key] = model
    return model


def remember_model(spark: SparkSession, base_dir: str, model: PipelineModel) -> None:
    """Make ``model`` the session's classifier for ``base_dir``."""
    key = _inputs_key(spark, base_dir, "training_lines", "stop_words")
    with _lock:
        _models[key] = model
