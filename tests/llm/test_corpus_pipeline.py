"""The stages that turn documents into packed sequences."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoevents.llm.storage import use_small_batches
from geoevents.session import checkpoint_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_and_pack_documents(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    documents = docs = spark.read.parquet(f"{base}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, base), "pipeline-test")
        if name != "packing":
            assert docs.columns == corpus_pipeline.COLUMNS
            assert docs.exceptAll(documents.select(*docs.columns)).isEmpty()
            kept = docs
            sizes.append(docs.count())
    # Only texts without a language may be missing from the table; all other stages reject some documents, and most are left.
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes[1:])) == 4 and sizes[-1] > sizes[0] / 2
    packed = docs.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens"))
    assert packed.where("packed != tokens").isEmpty()
    assert packed.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty() and packed.count() == kept.where("doc_id IS NOT NULL").count()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"word{n}" for n in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (3, "another text of its own"), (3, "with a repeated number")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", "text", *[F.lit(None).cast("string").alias(c) for c in ("lang", "source", "n_chars")])
    kept = corpus_pipeline.distinct_texts(spark, docs, "").select("doc_id").collect()
    assert sorted([r.doc_id for r in kept], key=repr) == [1, 3, None]


def test_no_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
        assert docs.isEmpty()


def test_a_stage_leaves_only_what_it_still_reads(spark):
    text = " ".join(f"word{n}" for n in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "another text of its own")], "doc_id long, text string").select(
        "doc_id", "text", *[F.lit(None).cast("string").alias(c) for c in ("lang", "source", "n_chars")])
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*/run-*"))
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert [folder.parent.name for folder in set(root.glob("*/run-*")) - before] == ["rejected"]
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_texts_go_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    ours, theirs = spark.newSession(), spark.newSession()
    theirs.conf.set(name, "1m")
    for session in (ours, theirs):
        use_small_batches(session)
    assert ours.conf.get(name) == "4m" and theirs.conf.get(name) == "1m"
