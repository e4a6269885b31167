"""Prepares a corpus of documents for training: from raw documents to packed sequences.

Each stage takes what the stage before it kept.  All but the last return the
columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from geoevents.llm.decontamination import benchmark_passages
from geoevents.llm.language import predict, train
from geoevents.llm.near_duplicates import near_duplicate_classes
from geoevents.llm.packing import pack_with_end_ids
from geoevents.llm.quality import judge_quality
from geoevents.llm.storage import broadcast_if_few, settled, use_small_batches, written
from geoevents.sources.tables import read_lines_table, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def lean(stage: Stage) -> Stage:
    """The stage with texts going to Python in small batches, as all stages share the memory of one session."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, docs, sf_dir)
    return run


def without(docs: DataFrame, rejected: Callable[[], DataFrame]) -> DataFrame:
    """The documents whose doc_id isn't among the rejected; those without a doc_id stay.

    Tables that were written to find the rejected are removed, so that they don't add up from stage to stage.
    """
    ids = settled(lambda: rejected().select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_few(ids), "doc_id", "left_anti").select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, among them those without a text or letter."""
    schema = docs.select(*COLUMNS).schema
    found = docs.select(*COLUMNS).mapInArrow(predict(train(docs)), ", ".join(
        [f"{field.name} {field.dataType.simpleString()}" for field in schema] + ["lang_pred string", "score double", "accepted boolean"]))
    return found.where("accepted").select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or don't read like prose."""
    return without(docs, lambda: judge_quality(docs).where("NOT kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest doc_id."""
    kept = without(docs, lambda: near_duplicate_classes(docs).where("doc_id != class_id"))
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 AND doc_id IS NOT NULL")
    return kept if repeated.isEmpty() else kept.where("doc_id IS NULL").union(kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without(docs, lambda: benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_with_end_ids(docs, keep_encoder=False)


STAGES: list[tuple[str, Stage]] = [
    ("language", lean(known_language)),
    ("quality", lean(good_quality)),
    ("near duplicates", lean(distinct_texts)),
    ("benchmarks", lean(without_benchmarks)),
    ("packing", lean(packed)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents, each written before the next."""
    docs = read_lines_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
