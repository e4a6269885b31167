"""Each job with reference SQL equals that SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import json
import os

import duckdb
import pytest

from geoevents.plans import archive, classify, feed, ingest, regions, text

CASES = [
    (ingest, ["ingest_quality_report", "coordinate_source_mix", "late_arrivals_report", "missed_message_estimate",
              "top_posters", "place_summary", "dedupe_raw_posts", "stream_located_posts", "collect_posts",
              "quarantine_raw_messages", "upsert_posts_table", "stream_dedup_posts", "ingest_feed"]),
    (feed, ["decorate_events", "dedupe_event_store", "event_file_audit", "event_grid_heatmap", "feed_age_counts",
            "latest_events_per_category", "feed_snapshot_changes", "daily_event_summary", "event_bursts"]),
    (regions, ["assign_regions", "posts_per_region_hour", "language_mix_by_region", "stream_region_window_counts"]),
    (classify, ["train_classifier", "train_toxicity_classifier", "term_counts_by_label", "score_archive",
                "detect_events", "backfill_events_by_day", "stream_category_counts_hourly", "top_terms_per_category",
                "prediction_mix_daily", "detect_events_from_feed", "maintain_event_table"]),
    (archive, ["archive_csv_scan", "load_archive_table"]),
    (text, ["extract_hashtags", "hashtag_counts_daily", "hashtag_cooccurrence", "trending_hashtags_window",
            "lemmatize_tokens", "extract_entities", "entity_mentions_by_day",
            "locate_posts_by_mention"]),
]
# Arguments of jobs that need or take some, and the parameters of their SQL.
END = dt.datetime(2024, 3, 11)
ARGUMENTS = {
    "feed_age_counts": {"as_of": END},
    "feed_snapshot_changes": {"as_of_1": END - dt.timedelta(hours=1), "as_of_2": END},
    "ingest_feed": {"languages": ["en", "es"], "regions": ["halden_metro", "uk"]},
}
PARAMS = [(m, n) for m, names in CASES for n in names]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return folder, con


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_job_equals_reference_sql(spark, tables, module, name):
    folder, con = tables
    arguments = ARGUMENTS.get(name, {})
    got = rows(getattr(module, name)(spark, folder, **arguments).collect())
    expected = rows(con.execute(getattr(module, name.upper() + "_SQL"), arguments or None).fetchall())
    assert got == expected


def test_live_event_map_equals_reference_sql(spark, tables):
    folder, con = tables
    as_of = dt.datetime(2024, 3, 8, 15)
    found = feed.live_event_map(spark, folder, as_of=as_of).collect()
    assert rows(r[:6] for r in found) == rows(con.execute(classify.LIVE_EVENT_MAP_SQL, {"as_of": as_of}).fetchall())
    assert [json.loads(r["feature"])["properties"]["id"] for r in found] == [r["id"] for r in found]
