"""Jobs over the labelled training CSV and the stop-word list: parsing,
quarantine, ingestion, class balance, token statistics and the model fit."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import path_exists, work_dir
from moodwire.operators import tokens as tok
from moodwire.operators.model import (cross_validate, fit_sentiment_model, hashed_features, load_model, predict,
                                      predict_label, save_model)
from moodwire.plans import common
from moodwire.sources import training_csv as csv
from moodwire.sources.stop_words import lower_stop_words, stop_word_set
from moodwire.sources.tables import store_step
from moodwire.functions.labels import decode_label


def training_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.table(spark, base_dir, "training_lines")


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headerless CSV as six string fields; malformed lines dropped."""
    return csv.csv_scan(training_lines(spark, base_dir))


def training_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well-formed line as an integer label and its text."""
    return csv.training_projection(training_lines(spark, base_dir))


def training_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that cannot be used, with the reason for each."""
    return csv.quarantined_lines(training_lines(spark, base_dir))


def decode_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class names of the labels of the well-formed lines."""
    return training_projection(spark, base_dir).select(
        "line_id", "label", decode_label("label").alias("sentiment"))


def write_training_table(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse ``lines`` once into a table at ``out_dir`` that keeps the valid
    examples (``rejected=false``) apart from the quarantined lines, which also
    carry their reason.  Returns the examples as written."""
    csv.classify_lines(lines).withColumn("rejected", F.col("reason").isNotNull()) \
       .write.partitionBy("rejected").parquet(out_dir)
    return spark.read.schema("line_id long, label int, text string, rejected boolean").parquet(out_dir) \
                .where("not rejected").drop("rejected")


def ingest_training_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid examples and the quarantined lines apart and return
    the examples as written."""
    return write_training_table(spark, training_lines(spark, base_dir),
                                f"{out_dir or work_dir(spark, 'training-ingest')}/lines")


def stop_word_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of lower-cased stop words token matching removes."""
    return stop_word_set(common.table(spark, base_dir, "stop_words"))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid examples per label, distinct texts and share of all examples."""
    ex = common.train_examples(spark, base_dir)
    per_label = ex.groupBy("label").agg(F.count("*").alias("lines"),
                                        F.countDistinct("text").alias("distinct_texts"))
    total = ex.count()
    return per_label.select("label", "lines", "distinct_texts",
                            (F.col("lines") / F.lit(float(total))).alias("share"))


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training texts that occur with more than one label."""
    ex = common.train_examples(spark, base_dir)
    per_pair = ex.groupBy("text", "label").agg(F.count("*").alias("n"))
    return (per_pair.groupBy("text")
            .agg(F.sort_array(F.collect_list("label")).alias("labels"), F.sum("n").alias("lines"))
            .where(F.size("labels") >= 2))


def _training_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return tok.token_rows(common.train_examples(spark, base_dir), ["line_id", "label"])


def token_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens that survive stop-word removal, per label: occurrences and
    the number of lines holding them."""
    marked = tok.marked_tokens(common.train_examples(spark, base_dir), ["label"])
    kept = tok.without_stop_words(marked, lower_stop_words(common.stop_words(spark, base_dir)))
    return kept.groupBy("label", "token").agg(F.count("*").alias("count"), F.sum("first_here").alias("lines"))


def stopword_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many training tokens each stop word removes, per label."""
    removed = tok.removed_tokens(_training_tokens(spark, base_dir),
                                 lower_stop_words(common.stop_words(spark, base_dir)))
    return removed.groupBy("label", F.lower("token").alias("word")).agg(F.count("*").alias("removed"))


def bucket_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct training tokens."""
    kept = tok.without_stop_words(_training_tokens(spark, base_dir),
                                  lower_stop_words(common.stop_words(spark, base_dir)))
    per_token = kept.groupBy("token").agg(F.count("*").alias("n"))
    return (tok.token_buckets(per_token).groupBy("bucket")
            .agg(F.count("*").alias("tokens"), F.sum("n").alias("occurrences"))
            .where(F.col("tokens") >= 2))


def training_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed term counts of each valid example, one row per bucket used."""
    return tok.term_counts(common.train_examples(spark, base_dir), ["line_id", "label"],
                           common.stop_words(spark, base_dir))


def logreg_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the multinomial classifier on hashed term counts (the session's
    fitted classifier, fitted here if it was not yet) and report its
    parameters: one row per class and feature with a non-zero coefficient,
    plus the intercepts (``feature`` null).  The table is the model's weight
    matrix, bounded by classes times features."""
    model = common.sentiment_model(spark, base_dir)
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    rows = [(int(c), int(f), float(coef[c, f])) for c in range(coef.shape[0])
            for f in range(coef.shape[1]) if coef[c, f] != 0.0]
    rows += [(int(c), None, float(v)) for c, v in enumerate(lr.interceptVector.toArray())]
    return spark.createDataFrame(rows, "label int, feature int, weight double")


def train_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Quarantine invalid lines, fit on all valid lines, save the model as
    the newest version at the model path (which replaces the model that
    loading the path returns) and predict every valid line with it."""
    out_dir = work_dir(spark, "train-model")
    examples = write_training_table(spark, training_lines(spark, base_dir), f"{out_dir}/lines")
    model = fit_sentiment_model(examples, common.stop_words(spark, base_dir))
    save_model(model, model_path or f"{out_dir}/model")
    common.remember_model(spark, base_dir, model)
    return predict(model, examples, out_col="predicted").select("line_id", "label", "predicted")


def fit_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the valid lines whose line_id is not a multiple of 5 and
    predict the held-out fifth."""
    ex = common.train_examples(spark, base_dir)
    held_out = (F.col("line_id") % 5) == 0
    model = fit_sentiment_model(ex.where(~held_out), common.stop_words(spark, base_dir))
    return predict(model, ex.where(held_out), out_col="predicted").select("line_id", "label", "predicted")


def retrain_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Retrain the saved classifier on more lines and replace it if the new
    one is at least as good on held-out lines.

    Lines fall into five parts by id.  Part 0 is held out.  The current model
    knows parts 1 and 2, the candidate parts 1 to 4.  Returns for each held-out
    line what the current model, the candidate and the model now served from
    ``model_path`` predict.
    """
    path = model_path or f"{work_dir(spark, 'retrain-model')}/model"
    words = common.stop_words(spark, base_dir)
    part = F.pmod("line_id", F.lit(5))
    examples = store_step(common.train_examples(spark, base_dir).withColumn("part", part), "examples")
    current = fit_sentiment_model(examples.where("part in (1, 2)"), words)
    save_model(current, path)
    candidate = fit_sentiment_model(examples.where("part <> 0"), words)

    scored = examples.where("part = 0")
    for name, model in [("current", current), ("candidate", candidate)]:
        scored = predict_label(model, scored, out_col=name)
    right = scored.agg(F.count_if(F.col("current") == F.col("label")).alias("current"),
                       F.count_if(F.col("candidate") == F.col("label")).alias("candidate")).first()
    if right.candidate >= right.current:
        save_model(candidate, path)
    served = predict_label(load_model(path), scored, out_col="served")
    return served.select("line_id", "label", *[F.col(c).cast("int") for c in ("current", "candidate", "served")])


REG_CANDIDATES = (0.0, 0.001, 0.01, 0.1)


def tune_classifier(spark: SparkSession, base_dir: str, model_path: str | None = None,
                    regs: tuple[float, ...] = REG_CANDIDATES, folds: int = 5) -> DataFrame:
    """Choose the penalty on squared weights by cross-validation and save the
    model refitted with it on all valid lines.

    Returns how many lines each candidate got right.  Of equally good ones the
    strongest penalty is chosen.
    """
    words = common.stop_words(spark, base_dir)
    examples = store_step(common.train_examples(spark, base_dir), "examples")
    features = store_step(hashed_features(examples, words).select(
        "label", "features", F.pmod("line_id", F.lit(folds)).alias("fold")), "features")
    lines = features.count()
    correct = cross_validate(features, "fold", folds, list(regs))
    best = max(regs, key=lambda reg: (correct[reg], reg))
    save_model(fit_sentiment_model(examples, words, reg=best),
               model_path or f"{work_dir(spark, 'tune-classifier')}/model")
    return spark.createDataFrame([(reg, lines, correct[reg], correct[reg] / lines, reg == best) for reg in regs],
                                 "reg double, lines long, correct long, accuracy double, chosen boolean")


def training_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label against predicted class over all valid lines."""
    model = common.sentiment_model(spark, base_dir)
    scored = predict(model, common.train_examples(spark, base_dir), out_col="predicted")
    return scored.groupBy("label", "predicted").agg(F.count("*").alias("lines"))


def ingest_new_training_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Ingest only the CSV files of ``lines`` not ingested before.

    Each run parses its new files once and writes the lines, valid and
    rejected ones apart, into a folder of its own.  Then it names the files and
    that folder in a manifest below ``root``.  Readers follow the manifest, so
    what a failed run left behind is never seen and a retry, with whatever
    other files, adds each file exactly once.  Returns the examples after the run.
    """
    manifest_path, runs = f"{root}/manifest", f"{root}/lines"
    offered = lines.select("file").distinct()
    known = path_exists(spark, f"{manifest_path}/_SUCCESS")
    new_files = offered.join(spark.read.parquet(manifest_path), "file", "left_anti") if known else offered
    new_files = new_files.checkpoint()
    if not known or not new_files.isEmpty():
        run_id = uuid.uuid4().hex
        csv.classify_lines(lines.join(new_files, "file", "left_semi")) \
           .withColumn("rejected", F.col("reason").isNotNull()) \
           .write.partitionBy("rejected").parquet(f"{runs}/run={run_id}")
        new_files.withColumn("run", F.lit(run_id)).write.mode("append").parquet(manifest_path)
    finished = spark.read.schema("file string, run string").parquet(manifest_path).select("run").distinct()
    schema = "line_id bigint, label int, text string, run string, rejected boolean"
    return spark.read.schema(schema).parquet(runs).where("not rejected") \
                .join(finished, "run", "left_semi").select("line_id", "label", "text")
