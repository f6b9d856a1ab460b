"""The sentiment classifier: a four-stage Spark ML pipeline.

Tokenizer (lower-case, split at white space) -> StopWordsRemover (case
ignored) -> HashingTF (1,000 raw term counts) -> LogisticRegression
(unregularised; labels are used as they are, so labels 0..4 give a
five-class multinomial model).  Fitting and scoring run on executors; the
only driver-side state is the fitted weight matrix.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import list_dirs, list_names, move_path, path_exists
from moodwire.functions.labels import decode_label
from moodwire.operators.tokens import NUM_FEATURES

# Internal column names; chosen so they never collide with input columns.
MODEL_TEXT = "_model_text"
_TOKENS = "_model_tokens"
_TERMS = "_model_terms"
_FEATURES = "_model_features"
_RAW = "_model_raw"
_PROBABILITY = "_model_probability"
_PREDICTION = "_model_prediction"
_INTERNAL = [MODEL_TEXT, _TOKENS, _TERMS, _FEATURES, _RAW, _PROBABILITY, _PREDICTION]

# Classifier settings: Spark's defaults with no regularisation.
LOGREG_PARAMS = dict(maxIter=100, regParam=0.0, elasticNetParam=0.0, tol=1e-6,
                     fitIntercept=True, standardization=True, family="auto",
                     threshold=0.5, aggregationDepth=2)


def feature_stages(stop_words: list[str], num_features: int = NUM_FEATURES) -> list:
    return [
        Tokenizer(inputCol=MODEL_TEXT, outputCol=_TOKENS),
        StopWordsRemover(inputCol=_TOKENS, outputCol=_TERMS, stopWords=list(stop_words),
                         caseSensitive=False),
        HashingTF(inputCol=_TERMS, outputCol=_FEATURES, numFeatures=num_features, binary=False),
    ]


def classifier(features_col: str = _FEATURES, reg: float = 0.0) -> LogisticRegression:
    """The unfitted classifier over a vector column, with ``reg`` as the
    strength of its penalty on squared weights."""
    return LogisticRegression(featuresCol=features_col, labelCol="label", predictionCol=_PREDICTION,
                              probabilityCol=_PROBABILITY, rawPredictionCol=_RAW,
                              **{**LOGREG_PARAMS, "regParam": reg})


def sentiment_pipeline(stop_words: list[str], num_features: int = NUM_FEATURES, reg: float = 0.0) -> Pipeline:
    """The unfitted pipeline over a text column."""
    return Pipeline(stages=feature_stages(stop_words, num_features) + [classifier(reg=reg)])


def _with_model_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn(MODEL_TEXT, F.coalesce(F.col(text_col), F.lit("")))


def fit_sentiment_model(examples: DataFrame, stop_words: list[str],
                        num_features: int = NUM_FEATURES, reg: float = 0.0) -> PipelineModel:
    """Fit on ``label INT, text STRING`` examples (labels not re-indexed).
    Labels number the classes, so negative ones raise an error that shows
    some of their rows."""
    negative = examples.where("label < 0").drop("text").take(5)
    if negative:
        raise ValueError(f"labels must not be negative: {[r.asDict() for r in negative]}")
    train = _with_model_text(examples.select(F.col("label").cast("double").alias("label"), "text"),
                             "text")
    return sentiment_pipeline(stop_words, num_features, reg).fit(train)


def hashed_features(df: DataFrame, stop_words: list[str], text_col: str = "text",
                    num_features: int = NUM_FEATURES) -> DataFrame:
    """Add a ``features`` vector column (term counts in hash buckets)."""
    out = _with_model_text(df, text_col)
    for stage in feature_stages(stop_words, num_features):
        out = stage.transform(out)
    return out.withColumnRenamed(_FEATURES, "features").drop(MODEL_TEXT, _TOKENS, _TERMS)


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text",
            out_col: str = "sentiment") -> DataFrame:
    """Score every row of ``df``; ``out_col`` is the predicted class name
    (null for null text or for a label without a name)."""
    scored = model.transform(_with_model_text(df, text_col))
    name = F.when(F.col(text_col).isNull(), F.lit(None).cast("string")) \
            .otherwise(decode_label(F.col(_PREDICTION)))
    return scored.withColumn(out_col, name).drop(*_INTERNAL)


def predict_label(model: PipelineModel, df: DataFrame, text_col: str = "text",
                  out_col: str = "prediction") -> DataFrame:
    """Score every row; ``out_col`` is the predicted numeric label."""
    scored = model.transform(_with_model_text(df, text_col))
    return scored.withColumn(out_col, F.col(_PREDICTION)).drop(*_INTERNAL)


def cross_validate(features: DataFrame, fold: str, folds: int, regs: list[float],
                   parallel: int = 4) -> dict[float, int]:
    """For each penalty strength, how many rows get their exact label from a
    model fitted on the other folds.

    ``features`` holds ``label``, a ``features`` vector and the fold number,
    and should be a stored table, as every fit reads it.  ``parallel`` fits
    are submitted at a time.
    """
    def correct(task: tuple[float, int]) -> int:
        reg, k = task
        model = classifier("features", reg).fit(features.where(F.col(fold) != k))
        return model.transform(features.where(F.col(fold) == k)).where(F.col(_PREDICTION) == F.col("label")).count()

    tasks = [(reg, k) for reg in regs for k in range(folds)]
    with ThreadPoolExecutor(parallel) as pool:
        counts = list(pool.map(correct, tasks))
    return {reg: sum(n for (r, _), n in zip(tasks, counts) if r == reg) for reg in regs}


def class_probabilities(model: PipelineModel, df: DataFrame, id_cols: list[str],
                        text_col: str = "text") -> DataFrame:
    """One row per input row and class: ``id_cols, label, probability``.
    Rows with null text give none."""
    scored = model.transform(_with_model_text(df.where(F.col(text_col).isNotNull()), text_col))
    return (scored.select(*id_cols, F.posexplode(vector_to_array(_PROBABILITY)).alias("label", "probability"))
            .withColumn("label", F.col("label").cast("int")))


VERSION = "version="


def _newest_version(path: str) -> str | None:
    path = path.rstrip("/")
    saved = [d for d in list_dirs(SparkSession.active(), path) if d.startswith(VERSION)]
    return f"{path}/{max(saved)}" if saved else None


def save_model(model: PipelineModel, path: str) -> None:
    """Make ``model`` the one saved at ``path``.

    Every save is a new version below the path, which appears in one step once
    it is complete.  So a reader finds the old model or the new one at any
    moment, and of two saves at once the later one counts.
    """
    spark, path, name = SparkSession.active(), path.rstrip("/"), f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    model.write().save(f"{path}/saving-{name}")
    move_path(spark, f"{path}/saving-{name}", f"{path}/{VERSION}{name}")


def load_model(path: str) -> PipelineModel:
    """The newest model saved at ``path``, or one that Spark itself saved
    there; a path without either raises."""
    return PipelineModel.load(_newest_version(path) or path)


def only_unfinished_saves(spark: SparkSession, path: str) -> bool:
    return all(name.startswith("saving-") for name in list_names(spark, path))


def load_or_train(spark: SparkSession, path: str, train) -> tuple[PipelineModel, bool]:
    """Load the model saved at ``path``; when there is none, call ``train()``
    and save its model there.  A path that holds anything else raises, so a
    damaged model is never silently replaced.  What a save left behind that
    broke off is no model.  Returns the model and whether it was trained in
    this call."""
    if path_exists(spark, path) and not only_unfinished_saves(spark, path):
        return load_model(path), False
    model = train()
    save_model(model, path)
    return model, True
