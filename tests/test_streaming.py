"""Streams: batch equals stream, restarts add nothing, first copies only, live refresh."""

import json
import os
from geoevents.streaming.runner import await_done


def post(i, **kw):
    msg = {"id": i, "created_at": "Wed Nov 15 12:00:00 +0000 2017", "text": f"post {i}", "lang": "en",
           "coordinates": {"coordinates": [-73.9, 40.7]}, "place": None}
    msg.update(kw)
    return json.dumps(msg)


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def text_stream(spark, folder):
    return spark.readStream.schema("value string").text(folder)


def test_backfill_rerun_leaves_one_copy(spark, sf0001, tmp_dir):
    from geoevents.plans import classify
    out = os.path.join(tmp_dir, "events")
    first = classify.backfill_events_by_day(spark, sf0001, out=out).count()
    again = classify.backfill_events_by_day(spark, sf0001, out=out)
    assert again.count() == first > 0


def test_event_table_ignores_files_merged_before(spark, tmp_dir):
    from geoevents.streaming import live_feed
    line = json.dumps({"id": 5, "time": "2024-03-10T12:00:00.000Z", "latitude": 1.0, "longitude": 2.0,
                       "text": "x", "prediction": 3.0})
    schema = "file_name string, line_no long, line string"
    src, table, ck = (os.path.join(tmp_dir, d) for d in ("in", "table", "ck"))
    rows = [("classified_data/a.json", 1, line), ("classified_data/b.json", 1, line)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(src, "b1"))

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        await_done(live_feed.merge_event_table(stream, table, ck))

    run()
    # The same file lines arrive again in a later batch.
    spark.createDataFrame(rows[:1], schema).write.parquet(os.path.join(src, "b2"))
    run()
    got = [(r["id"], r["copies"]) for r in live_feed.merged_events(spark, table).collect()]
    assert got == [(5, 2)]
    live_feed.compact_event_table(spark, table)
    assert [(r["id"], r["copies"]) for r in live_feed.merged_events(spark, table).collect()] == got
