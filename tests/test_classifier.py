"""The hashed-term Naive Bayes classifier: terms, buckets, parameters, labels, persistence."""

import glob
import math
import os

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import functions as F

from geoevents.functions.terms import ENGLISH_STOP_WORDS, with_terms
from geoevents.operators import classifier
from geoevents.plans import classify


def test_stop_words_match_spark_defaults(spark):
    assert len(ENGLISH_STOP_WORDS) == 181
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_terms_split_like_the_tokenizer(spark):
    df = spark.createDataFrame([("X  b",), (" x",), ("x  ",), ("",), (" ",), (None,), ("the, The x x",),
                                ("A\tb\u000bc",)], "text string")
    got = [r["terms"] for r in with_terms(df).collect()]
    assert got == [["x", "", "b"], ["", "x"], ["x"], [""], [], [""], ["the,", "x", "x"], ["b", "c"]]


def test_hash_buckets(spark):
    tf = HashingTF(numFeatures=5000)
    assert [tf.indexOf(t) for t in ["", "a", "fire", "storm", "traffic", "é"]] == [3372, 1467, 191, 3115, 6, 2903]


def small_model(spark):
    rows = spark.createDataFrame([(0, "hello lunch"), (0, "hello cat"), (4, "traffic jam"), (7, "storm flood storm"),
                                  (None, "ignored row")], "label long, text string")
    return classifier.train_classifier(rows)


def test_parameters_and_label_mapping(spark):
    model = small_model(spark)
    table = {(r["label"], r["bucket"]): r for r in classifier.model_table(spark, model).collect()}
    assert len(table) == 3 * 5000
    assert math.isclose(table[(0, 0)]["log_prior"], math.log(3 / 7))
    assert math.isclose(table[(4, 0)]["log_prior"], math.log(2 / 7))
    storm = HashingTF(numFeatures=5000).indexOf("storm")
    assert math.isclose(table[(7, storm)]["log_weight"], math.log(3 / 5003))
    posts = spark.createDataFrame([("hello lunch",), ("hello cat",), ("traffic jam",), ("storm flood storm",),
                                   ("the",), (None,)], "text string")
    preds = [r["prediction"] for r in classifier.predict(model, posts).collect()]
    assert preds == [0.0, 0.0, 4.0, 7.0, 0.0, 0.0]


def test_detect_drops_class_zero_and_keeps_columns(spark):
    model = small_model(spark)
    posts = spark.createDataFrame([(1, "storm"), (2, "lunch")], "id long, text string")
    events = classifier.detect_events(model, posts)
    assert events.columns == ["id", "text", "prediction"]
    assert [(r["id"], r["prediction"]) for r in events.collect()] == [(1, 7.0)]


def test_probability_of_the_predicted_class(spark):
    model = small_model(spark)
    posts = spark.createDataFrame([("storm",)], "text string")
    row = classifier.predict(model, posts, with_probability=True).first()
    assert row["prediction"] == 7.0 and 0.0 < row["probability"] <= 1.0


def test_save_refuses_existing_path(spark, tmp_dir):
    model = small_model(spark)
    path = os.path.join(tmp_dir, "model")
    classifier.model_save(model, path)
    with pytest.raises(Exception):
        classifier.model_save(model, path)
    classifier.model_save(model, path, overwrite=True)
    loaded = classifier.model_load(path)
    assert classifier.model_labels(loaded) == [0.0, 4.0, 7.0]
    assert classifier.model_num_features(loaded) == 5000
    posts = spark.createDataFrame([("traffic",)], "text string")
    assert classifier.predict(loaded, posts).first()["prediction"] == 4.0


def test_training_from_labelled_csv_equals_table_training(spark, sf0001, tmp_dir):
    from geoevents.plans import classify
    from geoevents.sources import tables
    table = tables.read_table(spark, sf0001, "training_posts")
    csv_dir = os.path.join(tmp_dir, "training")
    table.write.options(sep=";", quote='"', escape='"', header="false", ignoreLeadingWhiteSpace="false",
                        ignoreTrailingWhiteSpace="false").csv(csv_dir)
    model_dir = os.path.join(tmp_dir, "model")
    from_csv = classify.train_from_csv(spark, csv_dir, model_dir)
    with pytest.raises(Exception):
        classify.train_from_csv(spark, csv_dir, model_dir)
    from_table = classifier.train_classifier(table)
    a = sorted(classifier.model_table(spark, from_csv).collect())
    b = sorted(classifier.model_table(spark, from_table).collect())
    assert len(a) == len(b) and all(x["label"] == y["label"] and x["bucket"] == y["bucket"]
                                    and math.isclose(x["log_weight"], y["log_weight"]) for x, y in zip(a, b))


def test_models_from_term_sums_equal_trained_ones(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/training_posts.parquet")
    train, test = classifier.term_sums(posts, F.length("text") % 3 == 0)
    for smoothing in (0.1, 1.0):
        made = classifier.naive_bayes_stage((train + test).model(smoothing))
        fitted = classifier.naive_bayes_stage(classifier.train_classifier(posts, smoothing=smoothing))
        assert np.allclose(made.pi.toArray(), fitted.pi.toArray(), rtol=1e-12) and np.allclose(made.theta.toArray(), fitted.theta.toArray(), rtol=1e-12)


def test_released_model_lists_all_changed_posts(spark, sf0001, tmp_dir):
    models = os.path.join(tmp_dir, "models")
    found = {(r["file_name"], r["line_no"]): (r["old_prediction"], r["new_prediction"])
             for r in classify.release_tuned_model(spark, sf0001, models, candidates=(0.1, 20.0)).collect()}
    posts = classify.archive_posts(spark, sf0001, keep=["file_name", "line_no"])
    saved = classifier.model_load(glob.glob(os.path.join(models, "smoothing-*"))[0])
    old, new = ({(r["file_name"], r["line_no"]): r["prediction"] for r in classifier.predict(model, posts).collect()}
                for model in (classify.trained_model(spark, sf0001), saved))
    assert found == {key: (old[key], new[key]) for key in old if old[key] != new[key]}
    with pytest.raises(Exception, match="already exists"):
        classify.release_tuned_model(spark, sf0001, models, candidates=(0.1, 20.0))
