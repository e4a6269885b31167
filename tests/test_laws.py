"""Jobs without exact reference SQL, checked against brute force, round trips or stated bounds."""

import collections
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from geoevents import schemas
from geoevents.plans import archive, feed, ingest, regions, text


@pytest.fixture(scope="module")
def con(sf0001):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for name in ("raw_posts", "post_lines", "event_lines", "regions"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf0001, name + '.parquet')}'")
    return c


def test_map_feed_features_carry_their_row(spark, sf0001):
    rows = feed.map_feed(spark, sf0001, age="all").collect()
    assert rows
    for r in rows:
        f = json.loads(r["feature"])
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert f["properties"]["id"] == r["id"] and f["properties"]["text"] == r["text"]
        assert f["properties"]["prediction"] == r["prediction"]
        lon, lat, one = f["geometry"]["coordinates"]
        assert one == 1
        for got, want in ((lon, r["longitude"]), (lat, r["latitude"])):
            assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-6)


AS_OF = "2024-03-11 00:00:00"


def test_age_presets_nest(spark, sf0001):
    counts = {r["age"]: r["features"] for r in feed.feed_age_counts(spark, sf0001, AS_OF).collect()}
    ordered = [counts[a] for a in ["1_min", "10_min", "30_min", "1_hour", "all"]]
    assert ordered == sorted(ordered)
    assert counts["1_hour"] == feed.map_feed(spark, sf0001, "1_hour", AS_OF).count()


def test_collections_give_back_their_features(spark, sf0001):
    features = feed.map_feed(spark, sf0001, age="all")
    by_pred = collections.defaultdict(list)
    for r in features.collect():
        by_pred[r["prediction"]].append(json.loads(r["feature"]))
    groups = feed.feed_by_category(spark, sf0001, age="all").collect()
    assert len(groups) == len(by_pred)
    for g in groups:
        parsed = json.loads(g["collection"])["features"]
        assert g["features"] == len(parsed)
        ids = [p["properties"]["id"] for p in parsed]
        assert ids == sorted(ids, key=lambda x: (x is None, x))
        key = lambda p: json.dumps(p, sort_keys=True)
        assert sorted(map(key, parsed)) == sorted(map(key, by_pred[g["prediction"]]))
    lines = feed.map_feed_collection(spark, sf0001, "1_hour", AS_OF).orderBy("place").collect()
    document = json.loads("".join(r["line"] for r in lines))
    assert len(document["features"]) == feed.map_feed(spark, sf0001, "1_hour", AS_OF).count() > 0


def test_posts_lines_round_trip_on_the_feed(spark, sf0001, tmp_dir):
    lines = ingest.posts_lines_sink(spark, sf0001)
    path = os.path.join(tmp_dir, "lines.txt")
    with open(path, "w", encoding="utf-8") as f:
        for r in lines.collect():
            assert "\n" not in r["line"]
            f.write(r["line"] + "\n")
    back = spark.read.schema(schemas.POST).json(path)
    posts = ingest.stream_located_posts(spark, sf0001)
    assert sorted(back.collect(), key=repr) == sorted(posts.collect(), key=repr)


def test_heavy_hitters_against_exact_counts(spark, sf0001):
    rows = text._tags(spark, sf0001).where(F.col("time").isNotNull()).select(
        F.to_date("time").alias("day"), "tag").collect()
    per_day = collections.defaultdict(collections.Counter)
    for r in rows:
        per_day[r["day"]][r["tag"]] += 1
    got = {(r["day"], r["tag"]): r["occurrences"] for r in text.approx_trending_hashtags(spark, sf0001).collect()}
    for day, counts in per_day.items():
        total = sum(counts.values())
        for tag, n in counts.items():
            if n >= 0.01 * total:
                assert (day, tag) in got
            if n < 0.005 * total:
                assert (day, tag) not in got
        for (d, tag), est in got.items():
            if d == day:
                assert abs(est - counts[tag]) <= 0.005 * total


def test_distinct_posters_within_error(spark, sf0001):
    rows = regions.region_rows(spark, sf0001).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    exact = {(r["region"], r["day"]): r["n"] for r in
             rows.groupBy("region", F.to_date("time").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {(r["region"], r["day"]): r["users"] for r in regions.approx_distinct_posters(spark, sf0001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact if abs(approx[k] - exact[k]) > 1]
    assert all(e <= 0.15 for e in errors)
    assert sum(e > 0.05 for e in errors) <= 0.05 * len(exact)


def test_delay_quantiles_within_rank_error(spark, sf0001, con):
    delays = collections.defaultdict(list)
    for r in ingest._delays(spark, sf0001).select(F.to_date("received_at").alias("day"), "delay").collect():
        delays[r["day"]].append(r["delay"])
    for r in ingest.arrival_delay_quantiles(spark, sf0001).collect():
        values = sorted(delays[r["day"]])
        n = len(values)
        assert r["posts"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_sample_and_preview(spark, sf0001):
    scan = archive.archive_csv_scan(spark, sf0001).collect()
    table = collections.Counter(scan)
    sample = archive.sample_posts(spark, sf0001).collect()
    assert len(sample) == min(30, len(scan))
    assert all(collections.Counter(sample)[r] <= table[r] for r in sample)
    assert sorted(sample, key=repr) == sorted(archive.sample_posts(spark, sf0001).collect(), key=repr)
    assert sorted(sample, key=repr) != sorted(archive.sample_posts(spark, sf0001, seed=1).collect(), key=repr)
    preview = archive.preview_posts(spark, sf0001).collect()
    ids = sorted((r["tweet_id"] for r in scan), key=lambda x: (x is None, x))[:5]
    assert [r["tweet_id"] for r in preview] == ids


def test_clean_text_rules(spark, sf0001):
    rows = text.clean_social_text(spark, sf0001).collect()
    for r in rows:
        if r["tweet"] is None:
            assert r["cleaned"] is None
            continue
        c = r["cleaned"]
        assert not any(c[i] == c[i + 1] == c[i + 2] == c[i + 3] for i in range(len(c) - 3))


def test_tune_smoothing_picks_the_best_held_out_accuracy(spark, sf0001):
    from geoevents.plans import classify
    rows = classify.tune_smoothing(spark, sf0001, candidates=(0.1, 1.0, 10.0)).collect()
    assert len(rows) == 3
    held = {r["held_out"] for r in rows}
    assert len(held) == 1 and held.pop() > 0
    best = max(rows, key=lambda r: (r["accuracy"], -r["smoothing"]))
    assert [r["smoothing"] for r in rows if r["chosen"]] == [best["smoothing"]]
    assert all(0 <= r["correct"] <= r["held_out"] for r in rows)


def test_clusters_cover_every_annotated_post(spark, sf0001):
    clusters = text.cluster_post_terms(spark, sf0001, k=4).collect()
    annotated = text.annotate_posts(spark, sf0001).count()
    assert len(clusters) == annotated
    assert {r["cluster"] for r in clusters} <= set(range(4))
    again = sorted((r["file_name"], r["line_no"], r["cluster"]) for r in text.cluster_post_terms(spark, sf0001, k=4).collect())
    assert again == sorted((r["file_name"], r["line_no"], r["cluster"]) for r in clusters)
