"""Jobs over the detector's output folder: the map feed and event statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoevents import schemas
from geoevents.functions.categories import category_name
from geoevents.functions.messages import integer_field, is_single_object, wrapped_variant
from geoevents.operators import feed, incidents
from geoevents.operators.keyed import latest_by
from geoevents.operators.regions import assign_regions
from geoevents.session import run_folder
from geoevents.sources import event_json, tables
from geoevents.plans.classify import trained_model
from geoevents.streaming import live_feed
from geoevents.streaming.runner import await_done
from geoevents.streaming.snapshots import Publisher

EVENT_COLUMNS = ["id", "time", "latitude", "longitude", "text", "prediction"]


def event_lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_lines_table(spark, base, "event_lines")


def events(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    """Every event line of a data file that decodes as a JSON object."""
    return event_json.events_from_lines(event_lines(spark, base), keep)


def map_feed(spark: SparkSession, base: str, age: str = "1_hour", as_of=None) -> DataFrame:
    """Detected events of a recency window as GeoJSON point features."""
    return feed.geojson_feature(feed.filter_by_age(events(spark, base), age, as_of)).select(
        *EVENT_COLUMNS, "feature")


def map_feed_collection(spark: SparkSession, base: str, age: str = "1_hour", as_of=None) -> DataFrame:
    """The recency window as the one FeatureCollection document the map loads, sorted by id.

    Several tasks write the document's parts, so it may be of any size.  Returns
    its lines with the ``place`` to sort them by; an empty window has no features.
    """
    folder = run_folder(spark, "map_collection")
    feed.write_collection(map_feed(spark, base, age, as_of), folder)
    return feed.collection_lines(spark, folder)


def live_map_feed(spark: SparkSession, base: str, age: str = "1_hour", as_of=None) -> DataFrame:
    """The live feed's snapshot after reading every event line, refreshed at ``as_of``.

    The event lines are read as a stream into a day-partitioned event store;
    the refresh then publishes the window at the given instant.  Returns the
    published features.
    """
    folder = run_folder(spark, "live_map_feed")
    store, snapshots = f"{folder}/store", f"{folder}/snapshots"
    lines = tables.lines_stream(spark, base, "event_lines")
    await_done(live_feed.store_events(lines, store, f"{folder}/checkpoint"))
    live_feed.publish_window(Publisher(spark, snapshots), store, age, as_of, batch_id=0)
    return live_feed.published_features(spark, snapshots)


def live_event_map(spark: SparkSession, base: str, age: str = "1_hour", as_of=None) -> DataFrame:
    """The whole service over the raw feed: ingest, classification, event store and the map's document at ``as_of``.

    The model is loaded once; raw messages are read as a stream and their events
    appended as JSON lines.  Returns the features of the published document.
    ``streaming.live_feed.start_live_event_map`` runs the same without end.
    """
    model = trained_model(spark, base)
    folder = run_folder(spark, "live_event_map")
    store, snapshots = f"{folder}/classified_data", f"{folder}/map"
    await_done(live_feed.store_detected_events(tables.raw_line_stream(spark, base), model, store, f"{folder}/checkpoint"))
    live_feed.publish_window(Publisher(spark, snapshots), store, age, as_of, batch_id=0)
    return live_feed.published_features(spark, snapshots)


def feed_by_category(spark: SparkSession, base: str, age: str = "1_hour", as_of=None) -> DataFrame:
    """One FeatureCollection per event category for a recency window."""
    features = map_feed(spark, base, age, as_of)
    grouped = feed.feature_collection(features, by=["prediction"])
    return grouped.select("prediction", category_name(F.col("prediction")).alias("category"),
                          "features", "collection")


def decorate_events(spark: SparkSession, base: str) -> DataFrame:
    """Category name and marker style for every published event."""
    return feed.decorate(events(spark, base)).select("id", "prediction", "category", "icon", "color", "size")


def feed_age_counts(spark: SparkSession, base: str, as_of) -> DataFrame:
    """How many features each recency preset would show at ``as_of``."""
    ev = events(spark, base)
    flags = {age: feed.age_condition(age, as_of).cast("int") for age in feed.AGES}
    per_id = ev.groupBy("id").agg(*[F.sum(c).alias(a) for a, c in flags.items()])
    totals = per_id.agg(*[F.sum(a).alias(f"f_{a}") for a in feed.AGES],
                        *[F.count(F.when(F.col("id").isNotNull() & (F.col(a) > 0), 1)).alias(f"d_{a}")
                          for a in feed.AGES])
    stack = ", ".join(f"'{a}', `f_{a}`, `d_{a}`" for a in feed.AGES)
    return totals.selectExpr(f"stack({len(feed.AGES)}, {stack}) as (age, features, distinct_events)") \
        .select("age", F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
                F.col("distinct_events").cast("bigint").alias("distinct_events"))


def unique_events(spark: SparkSession, base: str, timed: bool = False) -> DataFrame:
    """One event per id: the copy in the smallest file name, then line number; with timed, of the copies that have a time."""
    ev = (events(spark, base, keep=["file_name", "line_no"]).where(F.col("id").isNotNull() & (F.col("time").isNotNull() | F.lit(not timed)))
          .withColumn("_pos", F.struct("file_name", "line_no")))
    return latest_by(ev, ["id"], "_pos", ["time", "latitude", "longitude", "text", "prediction"],
                     copies="copies", smallest=True)


def dedupe_event_store(spark: SparkSession, base: str) -> DataFrame:
    """Merge the detector's files into an event table keyed by id, as a stream of upserts."""
    folder = run_folder(spark, "event_table")
    lines = tables.lines_stream(spark, base, "event_lines")
    await_done(live_feed.merge_event_table(lines, f"{folder}/table", f"{folder}/checkpoint"))
    return live_feed.merged_events(spark, f"{folder}/table").select(*EVENT_COLUMNS, "copies")


def event_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which files the feed reads and how many of their lines are valid events."""
    lines = event_lines(spark, base)
    v = wrapped_variant(F.col("line"))
    valid = is_single_object(F.col("line"), v) & integer_field(v, ".id").isNotNull()
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(valid, 1)).alias("valid"))
            .select("file_name", event_json.file_kind(F.col("file_name")).alias("kind"), "lines", "valid",
                    (F.col("lines") - F.col("valid")).alias("invalid")))


def latest_events_per_category(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The most recent events of each category, for a news ticker."""
    ev = unique_events(spark, base, timed=True)
    w = Window.partitionBy("prediction").orderBy(F.col("time").desc(), F.col("id").desc())
    return (ev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("prediction", F.col("rank").cast("int").alias("rank"), "id", "time", "text"))


def feed_snapshot_changes(spark: SparkSession, base: str, as_of_1, as_of_2, age: str = "1_hour") -> DataFrame:
    """Events that enter or leave a recency window between two refreshes."""
    ev = events(spark, base).where(F.col("id").isNotNull())
    per_id = ev.groupBy("id").agg(
        F.max(feed.age_condition(age, as_of_1).cast("int")).alias("in_1"),
        F.max(feed.age_condition(age, as_of_2).cast("int")).alias("in_2"))
    return (per_id.where(F.col("in_1") != F.col("in_2"))
            .select("id", F.when(F.col("in_1") == 1, F.lit("left")).otherwise(F.lit("entered")).alias("change")))


def group_incidents(spark: SparkSession, base: str, seconds: int = 600, km: float = 5.0, members: str | None = None) -> DataFrame:
    """Group events of one category that lie close in time and place into incidents.

    Every event's id and incident_id are written to the folder ``members``.
    """
    stored = unique_events(spark, base).dropna(subset=["time", "latitude", "longitude", "prediction"])
    members = members or run_folder(spark, "incident_members")
    incidents.incident_members(stored, seconds, km).write.parquet(members)
    return incidents.incidents(stored, spark.read.parquet(members)).select(
        "incident_id", "prediction", "events", "first_time", "last_time", "latitude", "longitude", "hashtag")


def _event_points(spark: SparkSession, base: str) -> DataFrame:
    return (unique_events(spark, base, timed=True)
            .withColumn("lon", F.col("longitude").cast("double"))
            .withColumn("lat", F.col("latitude").cast("double")))


def daily_event_summary(spark: SparkSession, base: str) -> DataFrame:
    """Published events per day, region and category."""
    regions = tables.read_table(spark, base, "regions")
    located = assign_regions(_event_points(spark, base), regions)
    return (located.groupBy(F.to_date("time").alias("day"), "region", "prediction")
            .agg(F.count(F.lit(1)).alias("events"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))


def _cells(df: DataFrame) -> DataFrame:
    return (df.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
            .withColumn("cell_x", F.floor(F.col("longitude").cast("double") * 10).cast("int"))
            .withColumn("cell_y", F.floor(F.col("latitude").cast("double") * 10).cast("int")))


def event_grid_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Events on a 0.1-degree grid per category, for a heat map."""
    return (_cells(events(spark, base))
            .groupBy("cell_x", "cell_y", "prediction").agg(F.countDistinct("id").alias("events")))


WINDOW_SECONDS = 600
BASELINE_WINDOWS = 144


def event_bursts(spark: SparkSession, base: str, min_events: int = 5, factor: float = 3.0) -> DataFrame:
    """Ten-minute windows where a cell reports far more events of one category than over the previous day."""
    ev = _cells(events(spark, base)).where(F.col("time").isNotNull() & F.col("prediction").isNotNull())
    slot = F.floor(F.unix_timestamp("time") / WINDOW_SECONDS)
    counts = (ev.withColumn("slot", slot)
              .groupBy("cell_x", "cell_y", "prediction", "slot").agg(F.countDistinct("id").alias("events")))
    # Empty windows count 0, so the mean over the preceding day is the sum over
    # the 144 preceding slots divided by 144.
    w = (Window.partitionBy("cell_x", "cell_y", "prediction").orderBy("slot")
         .rangeBetween(-BASELINE_WINDOWS, -1))
    with_base = counts.withColumn(
        "baseline", F.coalesce(F.sum("events").over(w), F.lit(0)).cast("double") / BASELINE_WINDOWS)
    return (with_base.where((F.col("events") >= min_events) & (F.col("events") >= factor * F.col("baseline")))
            .select("cell_x", "cell_y", "prediction",
                    F.timestamp_seconds(F.col("slot") * WINDOW_SECONDS).alias("window_start"),
                    "events", "baseline"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

# Decoded event lines of data files, with their file position.
EVENT_ROWS_SQL = r"""
SELECT file_name, line_no,
       TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS id,
       try_strptime(json_extract_string(o, '$.time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS time,
       TRY_CAST(json_extract(o, '$.latitude') AS FLOAT) AS latitude,
       TRY_CAST(json_extract(o, '$.longitude') AS FLOAT) AS longitude,
       json_extract_string(o, '$.text') AS text,
       TRY_CAST(json_extract(o, '$.prediction') AS DOUBLE) AS prediction
FROM (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
                 THEN j END AS o
  FROM (SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS j FROM event_lines
        WHERE starts_with(file_name, 'classified_data/') AND file_name NOT LIKE 'classified_data/%/%'
          AND ends_with(file_name, '.json') AND NOT starts_with(file_name, 'classified_data/.')))
WHERE o IS NOT NULL
"""

UNIQUE_EVENTS_SQL = f"""
SELECT id, arg_min(time, (file_name, line_no)) AS time, arg_min(latitude, (file_name, line_no)) AS latitude,
       arg_min(longitude, (file_name, line_no)) AS longitude, arg_min(text, (file_name, line_no)) AS text,
       arg_min(prediction, (file_name, line_no)) AS prediction, count(*) AS copies
FROM ({EVENT_ROWS_SQL}) WHERE id IS NOT NULL GROUP BY id
"""

DECORATE_EVENTS_SQL = f"""
SELECT id, prediction,
  CASE prediction WHEN 1 THEN 'Entertainment' WHEN 2 THEN 'Politics' WHEN 3 THEN 'Technology' WHEN 4 THEN 'Traffic'
       WHEN 5 THEN 'Work' WHEN 6 THEN 'Crime or Terrorism' WHEN 7 THEN 'Weather or Disaster' ELSE 'Unknown' END,
  CASE prediction WHEN 1 THEN 'theatre' WHEN 2 THEN 'town-hall' WHEN 3 THEN 'telephone' WHEN 4 THEN 'car'
       WHEN 5 THEN 'suitcase' WHEN 6 THEN 'fire-station' WHEN 7 THEN 'wetland' ELSE 'rocket' END,
  CASE prediction WHEN 1 THEN '#00f' WHEN 2 THEN '#f0f' WHEN 3 THEN '#ff0' WHEN 4 THEN '#0ff'
       WHEN 5 THEN '#aa6' WHEN 6 THEN '#f00' WHEN 7 THEN '#b22' ELSE '#b0b' END,
  'm'
FROM ({EVENT_ROWS_SQL})
"""

DEDUPE_EVENT_STORE_SQL = UNIQUE_EVENTS_SQL

EVENT_FILE_AUDIT_SQL = r"""
SELECT file_name,
       CASE WHEN regexp_matches(file_name, '(^|/)\.[^/]*$') THEN 'hidden'
            WHEN starts_with(file_name, 'classified_data/') AND file_name LIKE 'classified_data/%/%' THEN 'subfolder'
            WHEN starts_with(file_name, 'classified_data/') AND ends_with(file_name, '.json') THEN 'data'
            ELSE 'other' END AS kind,
       count(*) AS lines, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid
FROM (SELECT file_name,
             coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
                      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT'), false) AS ok
      FROM (SELECT file_name, CASE WHEN json_valid(line) THEN line END AS j FROM event_lines))
GROUP BY file_name
"""

EVENT_GRID_HEATMAP_SQL = f"""
SELECT CAST(floor(CAST(longitude AS DOUBLE) * 10) AS INTEGER) AS cell_x,
       CAST(floor(CAST(latitude AS DOUBLE) * 10) AS INTEGER) AS cell_y, prediction, count(DISTINCT id) AS events
FROM ({EVENT_ROWS_SQL}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY ALL
"""

FEED_AGE_COUNTS_SQL = f"""
WITH e AS (SELECT id, epoch($as_of) - epoch(time) AS age FROM ({EVENT_ROWS_SQL})),
presets(age_name, secs) AS (VALUES ('1_min', 60), ('10_min', 600), ('30_min', 1800), ('1_hour', 3600),
                                   ('all', NULL))
SELECT age_name AS age, count(e.age) FILTER (WHERE secs IS NULL OR e.age <= secs) +
       count(*) FILTER (WHERE secs IS NULL AND e.age IS NULL) AS features,
       count(DISTINCT id) FILTER (WHERE secs IS NULL OR e.age <= secs) AS distinct_events
FROM presets, e GROUP BY age_name
"""

LATEST_EVENTS_PER_CATEGORY_SQL = f"""
SELECT prediction, CAST(rank AS INTEGER) AS rank, id, time, text FROM (
  SELECT *, row_number() OVER (PARTITION BY prediction ORDER BY time DESC, id DESC) AS rank
  FROM ({UNIQUE_EVENTS_SQL}) WHERE time IS NOT NULL)
WHERE rank <= 10
"""

FEED_SNAPSHOT_CHANGES_SQL = f"""
SELECT id, CASE WHEN in_1 THEN 'left' ELSE 'entered' END AS change FROM (
  SELECT id, bool_or(epoch($as_of_1) - epoch(time) <= 3600) AS in_1,
         bool_or(epoch($as_of_2) - epoch(time) <= 3600) AS in_2
  FROM ({EVENT_ROWS_SQL}) WHERE id IS NOT NULL GROUP BY id)
WHERE coalesce(in_1, false) <> coalesce(in_2, false)
"""

DAILY_EVENT_SUMMARY_SQL = f"""
SELECT CAST(time AS DATE) AS day, r.name AS region, prediction, count(*) AS events,
       min(time) AS first_time, max(time) AS last_time
FROM ({UNIQUE_EVENTS_SQL}) e JOIN regions r
  ON CAST(e.longitude AS DOUBLE) BETWEEN r.west AND r.east AND CAST(e.latitude AS DOUBLE) BETWEEN r.south AND r.north
WHERE time IS NOT NULL GROUP BY ALL
"""

EVENT_BURSTS_SQL = f"""
WITH counts AS (
  SELECT CAST(floor(CAST(longitude AS DOUBLE) * 10) AS INTEGER) AS cell_x,
         CAST(floor(CAST(latitude AS DOUBLE) * 10) AS INTEGER) AS cell_y, prediction,
         CAST(floor(epoch(time) / 600) AS BIGINT) AS slot, count(DISTINCT id) AS events
  FROM ({EVENT_ROWS_SQL})
  WHERE time IS NOT NULL AND prediction IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  GROUP BY ALL),
based AS (
  SELECT *, coalesce(sum(events) OVER (PARTITION BY cell_x, cell_y, prediction ORDER BY slot
                                        RANGE BETWEEN 144 PRECEDING AND 1 PRECEDING), 0) / 144.0 AS baseline
  FROM counts)
SELECT cell_x, cell_y, prediction, CAST(to_timestamp(slot * 600) AS TIMESTAMP) AS window_start, events, baseline
FROM based WHERE events >= 5 AND events >= 3 * baseline
"""
