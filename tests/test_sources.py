"""CSV and JSON files: parsing captured lines, round trips, skipping non-data files."""

import os

from pyspark.sql import functions as F

from geoevents import schemas
from geoevents.sources import event_json, post_csv


def lines_df(spark, lines, file_name="tweets/part-1.csv"):
    return spark.createDataFrame([(file_name, i + 1, l) for i, l in enumerate(lines)], schemas.FILE_LINES)


def test_csv_lines_typed_field_by_field(spark):
    lines = ['1;2024-03-07 13:10:42;40.907846;-73.9156485;hi', 'nan;2024-03-07 13:10:42;40,73;-73.9;x',
             '2;Wed Nov 15 12:00:00 +0000 2017;1;2;y', '3;2024-03-07 13:10:42;1;2;"a ""q""; b"',
             '4;2024-03-07 13:10:42;1;2;', '5;2024-03-07 13:10:42', '6;2024-03-07 13:10:42;1;2;z;extra', '']
    rows = post_csv.archive_from_lines(lines_df(spark, lines)).collect()
    assert len(rows) == 7
    assert rows[0]["tweet_id"] == 1 and rows[0]["lat"] == 40.907846 and rows[0]["lon"] == -73.9156485
    assert rows[1]["tweet_id"] is None and rows[1]["lat"] is None and rows[1]["lon"] == -73.9
    assert rows[2]["timestamp"] is None and rows[2]["tweet"] == "y"
    assert rows[3]["tweet"] == 'a "q"; b'
    assert rows[4]["tweet"] is None
    assert rows[5]["lat"] is None and rows[5]["tweet"] is None
    assert rows[6]["tweet"] == "z"


def test_hidden_and_bookkeeping_files_skipped(spark):
    df = lines_df(spark, ["1;2024-03-07 13:10:42;1;2;a"], "tweets/.part.swp").unionByName(
        lines_df(spark, ["2;2024-03-07 13:10:42;1;2;b"], "tweets/_tmp.csv")).unionByName(
        lines_df(spark, ["3;2024-03-07 13:10:42;1;2;c"], "tweets/ok.csv"))
    assert [r["tweet_id"] for r in post_csv.archive_from_lines(df).collect()] == [3]


def test_event_lines_decode_and_file_rules(spark):
    good = '{"id":1761000000000001503,"time":"2024-03-07T13:40:58.000Z","latitude":54.28479,"longitude":-10.694436,"text":"x","prediction":3.0}'
    df = spark.createDataFrame([
        ("classified_data/part-1.json", 1, good),
        ("classified_data/part-1.json", 2, '{"id":2}'),
        ("classified_data/part-1.json", 3, '{"id":3,"time"'),
        ("classified_data/.part-1.json.crc", 1, good),
        ("classified_data/_spark_metadata/0", 1, good),
        ("classified_data/notes.txt", 1, good),
    ], schemas.FILE_LINES)
    ev = event_json.events_from_lines(df).collect()
    assert [r["id"] for r in ev] == [1761000000000001503, 2]
    assert str(ev[0]["time"]) == "2024-03-07 13:40:58" and ev[1]["time"] is None
    kinds = {r["file_name"]: r["k"] for r in df.select("file_name", event_json.file_kind(F.col("file_name")).alias("k")).collect()}
    assert kinds == {"classified_data/part-1.json": "data", "classified_data/.part-1.json.crc": "hidden",
                     "classified_data/_spark_metadata/0": "subfolder", "classified_data/notes.txt": "other"}


def test_event_folder_scan_skips_non_data(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "classified_data")
    os.makedirs(os.path.join(folder, "sub"))
    good = '{"id":1,"time":"2024-03-07T13:40:58.000Z","latitude":1.5,"longitude":2.5,"text":"x","prediction":3.0}\n'
    for name in ["a.json", ".hidden.json", "notes.txt", os.path.join("sub", "b.json")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(good)
    open(os.path.join(folder, "empty.json"), "w").close()
    rows = event_json.events_json_scan(spark, folder).collect()
    assert len(rows) == 1 and rows[0]["id"] == 1 and rows[0]["prediction"] == 3.0


def test_only_plain_numbers_are_coordinates(spark):
    texts = ["40.5", " -7 ", "1e2", ".5", "nan", "inf", "40.5d", "40,73", "", None]
    lines = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, c2 string")
    for kind in ("float", "double"):
        found = [row[0] for row in lines.orderBy("n").select(post_csv.to_number("c2", kind)).collect()]
        assert found == [40.5, -7.0, 100.0, 0.5] + [None] * 6


def test_event_files_keep_lines_with_one_bad_field(spark, tmp_dir):
    with open(f"{tmp_dir}/part-0.json", "w") as file:
        # Made-up event lines: a whole one, a broken one, and one whose class is no number.
        file.write('{"id": 1, "prediction": 2.0}\n{"id": 2, "pred\n{"id": 3, "prediction": "x"}\n{"id": 4}] }\n')
    found = {row.id: row.prediction for row in event_json.events_json_scan(spark, tmp_dir).collect()}
    assert found == {1: 2.0, 3: None}
