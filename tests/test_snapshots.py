"""Snapshots that outlive their readers, tables that grow by batches, and tables rewritten by day."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from geoevents.operators import feed
from geoevents.sources import day_store
from geoevents.streaming import appended, snapshots
from geoevents.streaming.runner import await_done


def document(folder):
    """The map's document as its web server reads it: the part files in order of their names."""
    return json.loads("".join(open(part).read() for part in sorted(glob.glob(os.path.join(folder, "document", "part-*")))))


def features(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint").select(
        "id", F.lit(None).cast("timestamp").alias("time"), F.lit(40.5).cast("float").alias("latitude"),
        F.lit(-73.25).cast("float").alias("longitude"), F.lit('say "hi",\n').alias("text"), F.lit(7.0).alias("prediction"))
    return feed.geojson_feature(rows)


def test_readers_keep_their_snapshot_for_ten_refreshes(spark, tmp_dir):
    publisher = snapshots.Publisher(spark, tmp_dir, keep_seconds=600, now=iter(range(0, 1000, 5)).__next__)
    snapshots.publish_rows(publisher, spark.range(3), 0)
    opened = snapshots.current_rows(spark, tmp_dir)
    for batch in range(1, 11):
        snapshots.publish_rows(publisher, spark.range(batch), batch)
        assert snapshots.current_rows(spark, tmp_dir).count() == batch
    assert opened.count() == 3


def test_replaced_snapshots_go_after_a_while(spark, tmp_dir):
    old = snapshots.Publisher(spark, tmp_dir, now=lambda: 0)
    snapshots.publish_rows(old, spark.range(1), 0)
    publisher = snapshots.Publisher(spark, tmp_dir, keep_seconds=10, now=iter([1, 5, 14, 15, 40]).__next__)
    for batch in range(5):
        snapshots.publish_rows(publisher, spark.range(batch), batch)
    # The current one is left, the one that was replaced just now, and the one that another run made.
    left = [os.path.basename(f) for f in glob.glob(os.path.join(tmp_dir, "snapshots", "*"))]
    assert sorted(name.split("-")[1] for name in left) == ["0", "3", "4"]
    assert snapshots.current_rows(spark, tmp_dir).count() == 4


def test_document_is_valid_sorted_and_maybe_empty(spark, tmp_dir):
    ids = [5, 3, 3, 1764000000006377689, *range(100, 160)]
    feed.write_collection(features(spark, ids).repartition(7), os.path.join(tmp_dir, "full"))
    found = document(os.path.join(tmp_dir, "full"))
    assert found["type"] == "FeatureCollection"
    assert [f["properties"]["id"] for f in found["features"]] == sorted(ids)
    assert found["features"][0]["properties"]["text"] == 'say "hi",\n'
    feed.write_collection(features(spark, ids).where("id < 0"), os.path.join(tmp_dir, "empty"))
    assert document(os.path.join(tmp_dir, "empty")) == {"type": "FeatureCollection", "features": []}


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_dir):
    appended.append_batch(spark.range(3), tmp_dir, 0)
    appended.append_batch(spark.range(9), tmp_dir, 0)
    appended.append_batch(spark.range(2), tmp_dir, 1)
    assert sorted(map(tuple, appended.appended_rows(spark, tmp_dir).collect())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]


def test_compaction_keeps_the_meaning(spark, tmp_dir):
    def distinct(rows):
        return rows.groupBy("id").agg(F.max("batch").alias("batch"))
    for batch in range(3):
        appended.append_batch(spark.range(batch + 2), tmp_dir, batch)
    assert appended.compact(spark, tmp_dir, distinct) == 2
    assert appended.appended_rows(spark, tmp_dir).count() == 4
    appended.append_batch(spark.range(1), tmp_dir, 3)
    assert sorted(map(tuple, distinct(appended.appended_rows(spark, tmp_dir)).collect())) == [(0, 3), (1, 2), (2, 2), (3, 2)]


def test_a_table_takes_batches_of_one_checkpoint_only(spark, tmp_dir):
    source, table = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "table")
    spark.range(4).write.parquet(source)

    def run(checkpoint):
        await_done(appended.appending_sink(spark.readStream.schema("id bigint").parquet(source), table, os.path.join(tmp_dir, checkpoint)))
    run("a")
    run("a")
    with pytest.raises(Exception, match="another checkpoint"):
        run("b")
    assert appended.appended_rows(spark, table).count() == 4


def test_rewritten_days(spark, tmp_dir):
    def rows(*values):
        return spark.createDataFrame(values, "id bigint, d string").select("id", F.to_date("d").alias("day"))

    def stored():
        return sorted(((r["id"], r["day"] and r["day"].day) for r in day_store.read_days(spark, tmp_dir, spark.range(0).schema).collect()), key=repr)
    first = rows((1, "2024-03-01"), (2, "2024-03-02"), (3, "2024-03-03"), (4, None))
    day_store.replace_days(first, first, tmp_dir)
    day_store.replace_days(first, first, tmp_dir)
    assert stored() == [(1, 1), (2, 2), (3, 3), (4, None)]
    # The second day has no rows any more, the third isn't rewritten.
    day_store.replace_days(rows((5, "2024-03-01")), first.where("id != 3"), tmp_dir)
    assert stored() == [(3, 3), (5, 1)]
