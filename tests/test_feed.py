"""Recency windows, categories and GeoJSON features."""

import json

from pyspark.sql import functions as F

from geoevents.operators import feed

AS_OF = "2024-03-11 00:00:00"


def events(spark):
    rows = [(1, "2024-03-10 23:59:00", 7.0), (2, "2024-03-10 23:58:59", 0.0), (3, "2024-03-11 00:00:05", 8.0),
            (4, None, None), (5, "2024-03-10 22:59:59", 1.0)]
    df = spark.createDataFrame(rows, "id long, t string, prediction double")
    return df.select("id", F.to_timestamp("t").alias("time"), F.lit(40.5).cast("float").alias("latitude"),
                     F.lit(-73.25).cast("float").alias("longitude"), F.lit('say "hi"').alias("text"), "prediction")


def kept(df, age):
    return sorted(r["id"] for r in feed.filter_by_age(df, age, AS_OF).collect())


def test_age_bounds(spark):
    df = events(spark)
    assert kept(df, "1_min") == [1, 3]
    assert kept(df, "10_min") == [1, 2, 3]
    assert kept(df, "1_hour") == [1, 2, 3]
    assert kept(df, "all") == [1, 2, 3, 4, 5]
    assert kept(df, "2_min") == []


def test_presets_nest(spark):
    df = events(spark)
    counts = [feed.filter_by_age(df, a, AS_OF).count() for a in feed.AGES]
    assert counts == sorted(counts)


def test_categories(spark):
    got = {r["id"]: (r["category"], r["icon"], r["color"], r["size"]) for r in feed.decorate(events(spark)).collect()}
    assert got[1] == ("Weather or Disaster", "wetland", "#b22", "m")
    assert got[2] == ("Unknown", "rocket", "#b0b", "m")
    assert got[3] == got[4] == ("Unknown", "rocket", "#b0b", "m")
    assert got[5][0] == "Entertainment"


def test_feature_text(spark):
    row = feed.geojson_feature(events(spark)).where("id = 1").first()
    f = json.loads(row["feature"])
    assert f == {"type": "Feature",
                 "properties": {"id": 1, "time": "2024-03-10T23:59:00.000Z", "text": 'say "hi"', "prediction": 7.0},
                 "geometry": {"type": "Point", "coordinates": [-73.25, 40.5, 1.0]}}
    nulls = json.loads(feed.geojson_feature(events(spark)).where("id = 4").first()["feature"])
    assert nulls["properties"]["time"] is None and nulls["properties"]["prediction"] is None


def test_big_ids_stay_exact(spark):
    df = events(spark).withColumn("id", F.lit(1764000000006377689))
    f = json.loads(feed.geojson_feature(df).first()["feature"])
    assert f["properties"]["id"] == 1764000000006377689


def test_collection_sorted_by_id(spark):
    features = feed.geojson_feature(events(spark))
    doc = feed.feature_collection(features).first()
    parsed = json.loads(doc["collection"])
    assert parsed["type"] == "FeatureCollection"
    assert [f["properties"]["id"] for f in parsed["features"]] == [1, 2, 3, 4, 5]
