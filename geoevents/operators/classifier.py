"""Hashed-term multinomial Naive Bayes: training, scoring, persistence.

The model is one MLlib ``PipelineModel``: null text to '', Tokenizer,
StopWordsRemover, HashingTF (MurmurHash3, seed 42) and NaiveBayes, followed by
a stage mapping MLlib's class index back to the label value.  MLlib numbers
classes by the rank of their label, so without that stage a model trained on
labels {0, 4, 7} would predict 0, 1, 2.  Saving the whole pipeline keeps the
feature width and label list with the weights, so scoring never rebuilds a
hasher that might disagree with the one used in training.

Training is one distributed aggregation (per-label sums of sparse count
vectors, combined map-side); scoring is a narrow projection that runs on
batches and streams alike.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.terms import ENGLISH_STOP_WORDS, NUM_FEATURES

TEXT = "_nb_text"
TOKENS = "_nb_tokens"
TERMS = "_nb_terms"
FEATURES = "_nb_features"
SCORES = "_nb_scores"
PROBABILITY = "_nb_probability"
CLASS_INDEX = "_nb_class_index"
LABEL = "_nb_label"
WORK_COLUMNS = [TEXT, TOKENS, TERMS, FEATURES, SCORES, PROBABILITY, CLASS_INDEX]


def feature_stages(num_features: int = NUM_FEATURES, text_col: str = "text") -> list:
    return [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS {TEXT} FROM __THIS__"),
        Tokenizer(inputCol=TEXT, outputCol=TOKENS),
        StopWordsRemover(inputCol=TOKENS, outputCol=TERMS, stopWords=list(ENGLISH_STOP_WORDS),
                         caseSensitive=False),
        HashingTF(inputCol=TERMS, outputCol=FEATURES, numFeatures=num_features),
    ]


def training_rows(labelled: DataFrame, label_col: str = "label", text_col: str = "text") -> DataFrame:
    """Unlabelled rows are left out; every other row counts, repeats included."""
    return (labelled.where(F.col(label_col).isNotNull())
                    .select(F.col(label_col).cast("double").alias(LABEL), F.col(text_col).alias("text")))


def train_classifier(labelled: DataFrame, num_features: int = NUM_FEATURES, smoothing: float = 1.0,
                     label_col: str = "label", text_col: str = "text") -> PipelineModel:
    """Fit the whole scoring pipeline on ``label, text`` rows."""
    rows = training_rows(labelled, label_col, text_col)
    nb = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, predictionCol=CLASS_INDEX,
                    rawPredictionCol=SCORES, probabilityCol=PROBABILITY,
                    smoothing=smoothing, modelType="multinomial")
    fitted = Pipeline(stages=feature_stages(num_features) + [nb]).fit(rows)
    # The distinct labels are as many as the classes, a handful of values.
    return PipelineModel(stages=fitted.stages + [label_decoder(r[0] for r in rows.select(LABEL).distinct().collect())])


def label_decoder(labels: Iterable[float]) -> SQLTransformer:
    """The last stage of a model: MLlib's class index to the label of that rank."""
    label_list = ", ".join(repr(float(x)) + "D" for x in sorted(labels))
    return SQLTransformer(statement=(
        f"SELECT *, element_at(array({label_list}), CAST({CLASS_INDEX} AS INT) + 1) AS prediction "
        f"FROM __THIS__"))


@dataclass
class TermSums:
    """What Naive Bayes learns from labelled posts: per label their number and the sum of their term counts.

    A model for any smoothing follows from it without reading the posts again.
    """

    spark: SparkSession
    labels: dict[float, tuple[int, np.ndarray]]

    def __add__(self, other: TermSums) -> TermSums:
        none = (0, 0.0)
        return TermSums(self.spark, {label: tuple(a + b for a, b in zip(self.labels.get(label, none), other.labels.get(label, none)))
                                     for label in self.labels.keys() | other.labels.keys()})

    def model(self, smoothing: float = 1.0) -> PipelineModel:
        """The model that ``train_classifier`` would fit on the same posts."""
        width = len(next(iter(self.labels.values()))[1])
        # The sums stand for all posts of a label: one row with them, the rest without terms.
        rows = [(label, Vectors.dense(sums), 1.0) for label, (_, sums) in self.labels.items()]
        rows += [(label, Vectors.sparse(width, {}), float(posts - 1)) for label, (posts, _) in self.labels.items() if posts > 1]
        nb = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, weightCol="_nb_posts", predictionCol=CLASS_INDEX,
                        rawPredictionCol=SCORES, probabilityCol=PROBABILITY, smoothing=smoothing, modelType="multinomial")
        fitted = nb.fit(self.spark.createDataFrame(rows, [LABEL, FEATURES, "_nb_posts"]))
        return PipelineModel(stages=[*feature_stages(width), fitted, label_decoder(self.labels)])


def term_sums(labelled: DataFrame, held_out: Column, num_features: int = NUM_FEATURES) -> tuple[TermSums, TermSums]:
    """The sums of the posts that aren't held out and of those that are, in one aggregation."""
    rows = labelled.where(F.col("label").isNotNull()).withColumn("_held_out", held_out)
    features = PipelineModel(stages=feature_stages(num_features)).transform(rows)
    summed = (features.groupBy(F.col("label").cast("double").alias("label"), "_held_out")
              .agg(Summarizer.metrics("count", "sum").summary(F.col(FEATURES)).alias("s")).select("label", "_held_out", "s.count", "s.sum"))
    # Two rows a class, each as wide as the model.
    found = summed.collect()
    train, test = ({r["label"]: (r["count"], r["sum"].toArray()) for r in found if r["_held_out"] == part} for part in (False, True))
    return TermSums(labelled.sparkSession, train), TermSums(labelled.sparkSession, test)


def naive_bayes_stage(model: PipelineModel) -> NaiveBayesModel:
    return next(s for s in model.stages if isinstance(s, NaiveBayesModel))


def model_labels(model: PipelineModel) -> list[float]:
    statement = model.stages[-1].getStatement()
    inside = statement[statement.index("array(") + 6: statement.index(")", statement.index("array("))]
    return [float(x.strip().rstrip("D")) for x in inside.split(",")]


def model_num_features(model: PipelineModel) -> int:
    return next(s for s in model.stages if isinstance(s, HashingTF)).getNumFeatures()


def predict(model: PipelineModel, posts: DataFrame, with_probability: bool = False) -> DataFrame:
    """Add ``prediction`` (the label value, ties to the smallest) to each post.

    With ``with_probability`` also add the softmax probability of that label.
    Works on batch and streaming DataFrames.
    """
    scored = model.transform(posts)
    result = [F.col("prediction")]
    if with_probability:
        result.append(F.array_max(vector_to_array(F.col(PROBABILITY))).alias("probability"))
    keep = [c for c in posts.columns if c not in ("prediction", "probability")]
    # The scores sit behind a one-element explode: a filter on the prediction
    # cannot be pushed below it, so each post is scored once, not once for the
    # filter and again for the output.
    return scored.select(*keep, F.inline(F.array(F.struct(*result))))


def filter_events(scored: DataFrame) -> DataFrame:
    """Drop posts predicted as class 0, "no event"."""
    return scored.where(F.col("prediction") != 0.0)


def detect_events(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Score posts and keep those predicted as an event (class other than 0)."""
    return filter_events(predict(model, posts))


def model_save(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Persist the whole pipeline; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def model_load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted parameters: one row per (label, bucket) with log prior and log weight."""
    nb = naive_bayes_stage(model)
    labels = model_labels(model)
    pi = nb.pi.toArray().tolist()
    theta = nb.theta.toArray().tolist()
    rows = spark.createDataFrame(
        [(int(labels[k]), float(pi[k]), theta[k]) for k in range(len(labels))],
        "label bigint, log_prior double, weights array<double>")
    return rows.select("label", F.posexplode("weights").alias("bucket", "log_weight"), "log_prior") \
               .select("label", F.col("bucket").cast("int").alias("bucket"), "log_prior", "log_weight")
