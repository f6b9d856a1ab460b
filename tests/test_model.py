"""The classifier: fit quality, agreement with its own weights, saving and
reloading, load-or-train behaviour and scoring properties."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from moodwire.operators.model import hashed_features, load_model, load_or_train, predict, predict_label
from moodwire.plans import common, scoring, training


def test_train_model_fits_the_training_lines(spark, sf01, scratch_dir):
    out = training.train_model(spark, sf01, model_path=f"{scratch_dir}/model").toPandas()
    binary = out[out.label.isin([0, 4])]
    names = binary.label.map({0: "Negative", 4: "Positive"})
    assert (binary.predicted == names).mean() >= 0.85
    assert len(load_model(f"{scratch_dir}/model").stages) == 4
    # One row per valid line.
    assert len(out) == training.ingest_training_csv(spark, sf01, f"{scratch_dir}/ingest").count()


def test_each_training_line_is_parsed_once(spark, sf001, monkeypatch):
    examples, parsed = common.train_examples(spark, sf001), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(len(batch))
            yield batch

    monkeypatch.setattr(common, "train_examples", lambda *_: examples.mapInPandas(counted, examples.schema))
    monkeypatch.setattr(common, "_models", {})
    common.sentiment_model(spark, sf001)
    assert parsed.value == examples.count() > 0


def test_fit_holdout_generalises(spark, sf01):
    out = training.fit_holdout(spark, sf01).toPandas()
    assert (out.line_id % 5 == 0).all()
    binary = out[out.label.isin([0, 4])]
    assert (binary.predicted == binary.label.map({0: "Negative", 4: "Positive"})).mean() >= 0.70


def test_predictions_equal_argmax_of_weights(spark, sf01):
    model = common.sentiment_model(spark, sf01)
    lr = model.stages[-1]
    weights, bias = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    req = scoring.score_requests(spark, sf01).where(F.col("text").isNotNull())
    feats = hashed_features(req, common.stop_words(spark, sf01)).select(
        "request_id", vector_to_array("features").alias("x"))
    preds = predict_label(model, req).select("request_id", "prediction")
    rows = feats.join(preds, "request_id").collect()
    assert rows
    for r in rows:
        expected = int(np.argmax(weights @ np.array(r.x) + bias))
        assert expected == int(r.prediction)


def test_score_texts_ignores_case_and_white_space_runs(spark, sf01):
    model = common.sentiment_model(spark, sf01)
    # Made-up texts for the test: each group must get one sentiment.
    groups = [["Good day", "GOOD  DAY", " good day ", "good\tday\n"],
              ["bad, awful", "BAD, Awful"], ["", "   "]]
    rows = [(gi * 10 + i, t) for gi, g in enumerate(groups) for i, t in enumerate(g)]
    rows.append((99, None))
    df = spark.createDataFrame(rows, "id long, text string")
    out = {r.id: r.sentiment for r in predict(model, df).collect()}
    for gi, g in enumerate(groups):
        assert len({out[gi * 10 + i] for i in range(len(g))}) == 1
    assert out[99] is None
    assert out[0] is not None


def test_probabilities_sum_to_one_and_agree_with_prediction(spark, sf01):
    probs = scoring.score_probabilities(spark, sf01).toPandas()
    sums = probs.groupby("request_id").probability.sum()
    assert np.allclose(sums.values, 1.0, atol=1e-9)
    assert probs.probability.between(0, 1).all()
    assert set(probs.label) == set(range(5))
    best = probs.loc[probs.groupby("request_id").probability.idxmax()][["request_id", "label"]]
    named = scoring.score_texts(spark, sf01).toPandas().set_index("request_id").sentiment
    mapping = {0: "Negative", 2: "Neutral", 4: "Positive"}
    for r in best.itertuples():
        assert mapping.get(r.label) == named[r.request_id]


def test_model_reload_predicts_the_same(spark, sf01, scratch_dir):
    out = scoring.model_reload_predict(spark, sf01, model_path=f"{scratch_dir}/m").toPandas()
    assert len(out) == scoring.score_requests(spark, sf01).count()
    assert (out.before.fillna("<null>") == out.after.fillna("<null>")).all()


def test_load_or_train_trains_once_then_loads(spark, sf01, scratch_dir):
    path = f"{scratch_dir}/model"
    calls = []

    def train():
        calls.append(1)
        return common.sentiment_model(spark, sf01)

    _, trained = load_or_train(spark, path, train)
    assert trained and calls == [1]
    _, trained = load_or_train(spark, path, train)
    assert not trained and calls == [1]
    first = scoring.load_or_train_model(spark, sf01, model_path=path).toPandas()
    second = scoring.load_or_train_model(spark, sf01, model_path=path).toPandas()
    assert first.sort_values("request_id").equals(second.sort_values("request_id"))


def test_damaged_model_fails_instead_of_retraining(spark, sf01, scratch_dir):
    path = f"{scratch_dir}/broken"
    os.makedirs(path)
    with open(f"{path}/garbage", "w") as fh:
        fh.write("not a model")
    with pytest.raises(Exception):
        load_or_train(spark, path, lambda: pytest.fail("must not retrain"))


def test_confusion_sums_to_label_counts(spark, sf01):
    conf = training.training_confusion(spark, sf01).toPandas()
    dist = training.label_distribution(spark, sf01).toPandas().set_index("label").lines
    per_label = conf.groupby("label").lines.sum()
    assert per_label.to_dict() == dist.to_dict()
    binary = conf[conf.label.isin([0, 4])]
    hits = binary[((binary.label == 0) & (binary.predicted == "Negative"))
                  | ((binary.label == 4) & (binary.predicted == "Positive"))].lines.sum()
    assert hits >= 0.85 * binary.lines.sum()


def test_rescore_store_flags_changes_with_null_as_value(spark, sf01):
    out = scoring.rescore_store(spark, sf01).toPandas()
    a, b = out.tw_class.fillna("<null>"), out.new_class.fillna("<null>")
    assert (out.changed == (a != b)).all()
    assert out.loc[out.tw_text.isna(), "new_class"].isna().all()


def test_logreg_is_multinomial_over_labels_as_they_are(spark, sf01):
    weights = training.logreg_fit(spark, sf01).toPandas()
    assert set(weights.label) == set(range(5))
    assert weights.feature.dropna().between(0, 999).all()


def test_saved_model_replaces_the_old_one(spark, scratch_dir, monkeypatch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF

    from moodwire.operators import model as models
    from moodwire.operators.model import load_model, save_model
    fitted = lambda n: Pipeline(stages=[HashingTF(inputCol="w", outputCol="f", numFeatures=n)]).fit(
        spark.createDataFrame([(["a"],)], "w array<string>"))
    path = f"{scratch_dir}/model"
    fitted(8).save(path)  # a plain saved pipeline
    assert load_model(path).stages[0].getNumFeatures() == 8
    save_model(fitted(16), path)
    assert load_model(path).stages[0].getNumFeatures() == 16
    # Whatever a save does, the path holds a whole model before and after each step.
    move, seen = models.move_path, []

    def watched(*args):
        seen.append(load_model(path).stages[0].getNumFeatures())
        move(*args)
        seen.append(load_model(path).stages[0].getNumFeatures())

    monkeypatch.setattr(models, "move_path", watched)
    save_model(fitted(32), path)
    assert seen == [16, 32] and load_model(path).stages[0].getNumFeatures() == 32


def test_broken_off_save_leaves_no_model(spark, scratch_dir, monkeypatch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF

    from moodwire.operators import model as models
    fitted = Pipeline(stages=[HashingTF(inputCol="w", outputCol="f")]).fit(spark.createDataFrame([(["a"],)], "w array<string>"))

    def fail(*args):
        raise OSError("broken off")

    with monkeypatch.context() as patch:
        patch.setattr(models, "move_path", fail)
        with pytest.raises(OSError):
            models.save_model(fitted, f"{scratch_dir}/model")
    assert load_or_train(spark, f"{scratch_dir}/model", lambda: fitted)[1]
    assert not load_or_train(spark, f"{scratch_dir}/model", lambda: pytest.fail("must not retrain"))[1]


def test_retrained_model_is_served_only_if_as_good(spark, sf001, scratch_dir):
    from moodwire.operators.model import load_model, predict_label
    from moodwire.plans import training
    path = f"{scratch_dir}/model"
    rows = training.retrain_model(spark, sf001, path).collect()
    assert rows and all(r.line_id % 5 == 0 for r in rows)
    better = sum(r.candidate == r.label for r in rows) >= sum(r.current == r.label for r in rows)
    assert all(r.served == (r.candidate if better else r.current) for r in rows)
    held_out = training.common.train_examples(spark, sf001).where("line_id % 5 = 0")
    again = {r.line_id: r.prediction for r in predict_label(load_model(path), held_out).collect()}
    assert again == {r.line_id: r.served for r in rows}


def test_tuning_counts_every_line_once_and_saves_the_choice(spark, sf001, scratch_dir):
    from moodwire.operators.model import load_model
    from moodwire.plans import training
    path = f"{scratch_dir}/model"
    rows = training.tune_classifier(spark, sf001, path, regs=(0.0, 0.1)).collect()
    lines = training.common.train_examples(spark, sf001).count()
    assert [r.lines for r in rows] == [lines, lines]
    chosen, = [r for r in rows if r.chosen]
    assert (chosen.correct, chosen.reg) == max((r.correct, r.reg) for r in rows)
    assert load_model(path).stages[-1].getRegParam() == chosen.reg
    assert all(r.correct > lines / 2 for r in rows)


def test_negative_labels_are_named(spark):
    from moodwire.operators.model import fit_sentiment_model
    examples = spark.createDataFrame([(1, 0, "bad"), (2, 4, "good"), (77, -3, "odd")], "line_id long, label int, text string")
    with pytest.raises(ValueError, match="77"):
        fit_sentiment_model(examples, [])
