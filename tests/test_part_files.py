"""Streaming queries over tables that are stored as folders of part files."""

import datetime as dt
import json

import pytest

from geoevents import schemas
from geoevents.plans import classify, feed, ingest, regions, text

# Made up for the test.
AT = dt.datetime(2024, 3, 7, 13, 0, 0)
POSTS = [json.dumps({"id": n, "created_at": "Thu Mar 07 13:00:00 +0000 2024", "text": "storm flood #storm", "lang": "en",
                     "coordinates": {"coordinates": [-73.9, 40.7]}, "place": None}) for n in (1, 2)]
EVENTS = [f'{{"id":{n},"time":"2024-03-07T13:00:00.000Z","latitude":40.7,"longitude":-73.9,"text":"storm","prediction":7.0}}' for n in (1, 2)]
TABLES = {
    "raw_posts": ([(1, AT, POSTS[0]), (2, AT, POSTS[1]), (3, AT, "{bad")], schemas.RAW_LINES),
    "event_lines": ([("classified_data/part-1.json", n + 1, line) for n, line in enumerate(EVENTS)], schemas.FILE_LINES),
    "post_lines": ([("tweets/part-1.csv", n, f"{n};2024-03-07 13:00:00;40.7;-73.9;storm flood") for n in (1, 2)], schemas.FILE_LINES),
    "training_posts": ([(0, "lunch weekend"), (7, "storm flood")], schemas.LABELLED),
    "regions": ([("ne_usa", -74.44, 40.23, -73.44, 41.23), ("uk", -10.85, 49.82, 2.02, 59.48)], "name string, west double, south double, east double, north double"),
    "lexicon": ([("storm", "NN"), ("flood", "NN")], "token string, tag string"),
    "lemmas": ([("storms", "storm")], "form string, lemma string"),
    "gazetteer": ([("Halden City", "LOCATION")], "phrase string, tag string"),
}
# Query, a column of its result and that column's values.
RESULTS = [
    (feed.dedupe_event_store, "id", [1, 2]),
    (ingest.ingest_feed, "seq", [1, 2, 3]),
    (classify.maintain_event_table, "id", [1, 2]),
    (ingest.quarantine_raw_messages, "seq", [3]),
    (classify.preview_event_stream, "id", [1, 2]),
    (classify.stream_category_counts_hourly, "events", [2]),
    (text.stream_annotations, "id", [1, 2]),
    (ingest.stream_dedup_posts, "id", [1, 2]),
    (regions.stream_region_window_counts, "posts", [2]),
    (text.trending_hashtags_window, "posts", [2] * 6),
    (ingest.upsert_posts_table, "id", [1, 2]),
]


@pytest.fixture(scope="module")
def tables_in_parts(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("parts"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("query, column, values", RESULTS)
def test_streams_read_all_parts_of_a_table(spark, tables_in_parts, query, column, values):
    assert sorted(row[column] for row in query(spark, tables_in_parts).collect()) == values
