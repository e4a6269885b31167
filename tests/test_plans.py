"""Shapes of physical plans that the jobs rely on for speed at scale."""

from pyspark.sql import functions as F

from geoevents.operators import classifier
from geoevents.plans import classify, feed, ingest, text


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_feed_line_is_parsed_once(spark, sf0001):
    plan = executed(ingest.ingest_quality_report(spark, sf0001))
    assert plan.count("parseJson") == 1


def test_each_post_is_scored_once(spark, sf0001):
    rows = spark.createDataFrame([(0, "lunch"), (7, "storm flood")], "label long, text string")
    model = classifier.train_classifier(rows)
    posts = spark.createDataFrame([(1, "storm"), (2, "lunch")], "id long, text string")
    plan = executed(classifier.detect_events(model, posts).where(F.col("prediction") > 1))
    assert plan.count("UDF(UDF(UDF(") == 1


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = executed(feed.latest_events_per_category(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_dictionaries_are_broadcast(spark, sf0001):
    plan = executed(text.lemmatize_tokens(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = classify.archive_posts(spark, sf0001).select("id")
    df.write.format("noop").mode("overwrite").save()
    scan = [l for l in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in l][0]
    assert "ReadSchema: struct<file_name:string,line:string>" in scan


def test_feed_texts_need_no_python(spark, sf0001):
    plan = executed(text.hashtag_counts_daily(spark, sf0001))
    assert "EvalPython" not in plan


def test_phrases_are_looked_up_by_their_first_word(spark, sf0001):
    plan = executed(text.extract_entities(spark, sf0001))
    assert "BroadcastHashJoin [_first" in plan
