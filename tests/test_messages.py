"""Raw feed lines: which are posts, and how their fields and points are decoded."""

import json

from geoevents.functions.messages import decode_messages
from geoevents.operators import ingest


def post(**overrides):
    msg = {"id": 1, "created_at": "Wed Nov 15 12:00:00 +0000 2017", "text": "storm", "lang": "en",
           "coordinates": None, "place": None}
    msg.update(overrides)
    return json.dumps(msg)


def decode(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "seq long, value string")
    return {r["seq"]: r for r in decode_messages(df).collect()}


def test_malformed_lines_are_not_objects(spark):
    lines = ["{bad", "null", "[1]", "{'id':1}", '{"id":1} x', "", '{"id":1}]', '{"a":1},{"b":2}', "42"]
    rows = decode(spark, lines)
    assert [rows[i]["is_object"] for i in range(len(lines))] == [False] * len(lines)


def test_post_keys_required(spark):
    rows = decode(spark, ['{"limit":{"track":3}}', json.dumps({"id": 1, "created_at": "x", "text": "t",
                                                               "coordinates": None}), post()])
    assert rows[0]["is_object"] and not rows[0]["is_post"]
    assert not rows[1]["is_post"]
    assert rows[2]["is_post"]


def test_point_resolution(spark):
    ring = [[-74, 40], [-74, 41], [-73, 41], [-73, 40]]
    lines = [
        post(coordinates={"coordinates": [-73.94, 40.73]}, place={"bounding_box": {"coordinates": [ring]}}),
        post(place={"bounding_box": {"coordinates": [ring]}}),
        post(place={"bounding_box": {"coordinates": [ring + [ring[0]]]}}),
        post(place={"bounding_box": {"coordinates": [ring[:3]]}}),
        post(place={"bounding_box": None}),
        post(),
        post(coordinates={"coordinates": [0, 51.5]}),
    ]
    rows = decode(spark, lines)
    assert (rows[0]["lat"], rows[0]["lon"], rows[0]["point_source"]) == (40.73, -73.94, "point")
    assert (rows[1]["lat"], rows[1]["lon"], rows[1]["point_source"]) == (40.5, -73.5, "place")
    assert (rows[2]["lat"], rows[2]["lon"]) == (40.5, -73.5)
    for i in (3, 4, 5):
        assert (rows[i]["lat"], rows[i]["lon"], rows[i]["point_source"]) == (0.0, 0.0, "none")
    assert (rows[6]["lat"], rows[6]["lon"]) == (51.5, 0.0)


def test_text_time_and_ids(spark):
    lines = [post(id=1764000000006377688, text="a &amp;lt; &quot; &eacute;\r\nb"),
             post(created_at="2024-03-04T00:00:00Z"), post(created_at="Xyz Nov 15 12:00:00 +0000 2017"),
             post(created_at="Wed Nov 15 12:00:00 +0100 2017")]
    rows = decode(spark, lines)
    assert rows[0]["id"] == 1764000000006377688
    assert rows[0]["text"] == 'a &lt; " é  b'
    assert str(rows[0]["time"]) == "2017-11-15 12:00:00"
    assert rows[1]["time"] is None and rows[2]["time"] is None and rows[3]["time"] is None


def test_ingest_keeps_english_posts_in_boxes_once(spark):
    lines = [
        post(coordinates={"coordinates": [-74.44, 40.23]}),          # on the box corner
        post(coordinates={"coordinates": [-73.95, 40.75]}, lang="fr"),
        post(coordinates={"coordinates": [10.0, 10.0]}),
        post(coordinates={"coordinates": [0.0, 51.5]}),
        post(lang=None, coordinates={"coordinates": [-73.95, 40.75]}),
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    kept = ingest.ingest_posts(df, extra=["seq"]).collect()
    assert sorted(r["seq"] for r in kept) == [0, 3]
    reasons = {r["seq"]: r["reason"] for r in ingest.ingest_reason(df).select("seq", "reason").collect()}
    assert reasons == {0: "kept", 1: "not_english", 2: "outside_regions", 3: "kept", 4: "not_english"}


def test_located_posts_drop_only_the_zero_sentinel(spark):
    lines = [post(), post(coordinates={"coordinates": [0, 51.5]}), post(coordinates={"coordinates": [0, 0]})]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    kept = ingest.located_posts(df, extra=["seq"]).select("seq").collect()
    assert sorted(r["seq"] for r in kept) == [1]


def test_quarantine_reasons(spark):
    lines = ["{bad", '{"limit":{"track":3}}', '{"delete":{"status":{"id":5}}}', '{"id":1}', post()]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], "seq long, received_at timestamp, value string")
    got = {r["seq"]: r["reason"] for r in ingest.line_outcomes(df).where("outcome = 'quarantined'").select("seq", "reason").collect()}
    assert got == {0: "malformed", 1: "limit_notice", 2: "delete_notice", 3: "missing_key"}


def test_retweet_count_must_be_an_integer(spark):
    rows = decode(spark, [post(retweet_count=3), post(retweet_count=2.5), post(retweet_count="4")])
    assert [rows[i]["retweet_count"] for i in range(3)] == [3, None, None]


def test_named_line_filters(spark):
    lines = ["{bad", '{"limit":{"track":3}}', post(), "[1]"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    assert sorted(r["seq"] for r in ingest.drop_malformed_json(df).collect()) == [1, 2]
    assert [r["seq"] for r in ingest.drop_non_posts(df).collect()] == [2]
