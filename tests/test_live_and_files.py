"""The live map feed, the CSV folder stream into the detector, JSON-line and labelled files."""

import datetime as dt
import json
import os
import time
from geoevents.sources import post_csv
from geoevents.streaming import live_feed, snapshots

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def event_line(i, when, prediction=7.0):
    return json.dumps({"id": i, "time": when.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "latitude": 40.5,
                       "longitude": -73.5, "text": f"event {i}", "prediction": prediction})


def test_live_feed_ages_out_without_new_input(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "classified_data")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write(event_line(1, T0 - dt.timedelta(seconds=30)) + "\n" + event_line(2, T0 - dt.timedelta(seconds=300)) + "\n")
    now = [T0]
    store, snaps, ck = (os.path.join(tmp_dir, d) for d in ("store", "snapshots", "ck"))
    writer, refresher = live_feed.start_live_map_feed(
        spark, live_feed.event_file_stream(spark, folder), store, snaps, ck, age="1_min", refresh="1 second",
        clock=lambda: now[0])
    seen = []
    try:
        deadline = time.time() + 90
        while time.time() < deadline:
            time.sleep(0.5)
            if snapshots.newest(spark, snaps) is None:
                continue
            ids = sorted(r["id"] for r in live_feed.published_features(spark, snaps).collect())
            if not seen or seen[-1] != ids:
                seen.append(ids)
            if ids == [1]:
                now[0] = T0 + dt.timedelta(seconds=45)
            if ids == [] and [1] in seen:
                break
    finally:
        refresher.stop()
        writer.stop()
    # A refresh may come before the event is stored; then the 30-second-old event
    # shows, and later refreshes, with no new input, show it aged out.
    assert [ids for ids in seen if ids] == [[1]]
    assert seen[-1] == []


def test_labelled_csv_scan(spark, tmp_dir):
    path = os.path.join(tmp_dir, "training.csv")
    with open(path, "w") as f:
        f.write('7;storm "flood"\n;no label\n0;"lunch; weekend"\nx;bad label\n')
    rows = post_csv.labelled_csv_scan(spark, path).collect()
    assert [(r["label"], r["text"]) for r in rows] == [(7, 'storm "flood"'), (None, "no label"),
                                                       (0, "lunch; weekend"), (None, "bad label")]
