"""The live map: events stored as they arrive, and the recency window republished on a clock.

Events are appended to a store partitioned by day.  A clock stream (Spark's
``rate`` source) fires every refresh period even when no event arrives, and each
firing publishes the recency window as a new snapshot, so old events age out on
time.  A snapshot holds the window's rows and the GeoJSON document for the map;
readers of an older one aren't disturbed (see ``snapshots``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from geoevents import schemas
from geoevents.functions.geo import INGEST_BOXES
from geoevents.operators import classifier, feed, ingest
from geoevents.operators.keyed import latest_by
from geoevents.session import exists
from geoevents.sources import event_json, sinks
from geoevents.streaming.appended import DRAIN, appended_rows, appending_sink, compact
from geoevents.streaming.snapshots import Publisher, current_folder

EVENT_COLUMNS = ["id", "time", "latitude", "longitude", "text", "prediction"]
REFRESH = "5 seconds"


def event_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New ``*.json`` event files of the detector's folder, decoded with the event schema."""
    return event_json.decoded(spark.readStream.option("pathGlobFilter", "*.json").text(folder))


def store_events(events_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append events as JSON lines to a store partitioned by day.

    Takes decoded events, or captured lines (``file_name, line_no, line``) that
    are decoded with the folder's file rules first.
    """
    ev = events_stream
    if "line" in ev.columns:
        ev = event_json.events_from_lines(ev)
    return sinks.stream_json_sink(ev.select(*EVENT_COLUMNS, F.to_date("time").alias("day")), store, checkpoint,
                                  trigger or DRAIN, partition_by=["day"])


def store_detected_events(raw_stream: DataFrame, model: PipelineModel, store: str, checkpoint: str, trigger: dict | None = None,
                          languages=("en",), boxes=INGEST_BOXES) -> StreamingQuery:
    """Ingest raw messages, classify the posts with a loaded model and append the events to the store."""
    return store_events(classifier.detect_events(model, ingest.ingest_posts(raw_stream, languages, boxes)), store, checkpoint, trigger)


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """The store's events with their ``day``; none while nothing has been stored."""
    schema = StructType([*schemas.EVENT.fields, StructField("day", DateType())])
    if not exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("timestampFormat", event_json.EVENT_TIME_FORMAT).json(store)


def window_rows(events: DataFrame, age: str, as_of) -> DataFrame:
    """Events of a recency window as map features, reading only the days that the window can reach."""
    if age in feed.AGE_PRESETS:
        cutoff = feed.as_timestamp(as_of) - F.expr(f"INTERVAL {feed.AGE_PRESETS[age]} SECONDS")
        events = events.where(F.col("day") >= F.to_date(cutoff))
    return feed.geojson_feature(feed.filter_by_age(events, age, as_of)).select(*EVENT_COLUMNS, "feature")


def publish_window(publisher: Publisher, store: str, age: str, as_of, batch_id: int) -> None:
    """Publish the recency window at ``as_of``: its rows and its GeoJSON document."""
    rows = window_rows(stored_events(publisher.spark, store), age, as_of)
    publisher.publish(batch_id, lambda folder: feed.write_collection(rows, folder))


def published_features(spark: SparkSession, out: str) -> DataFrame:
    """The features of the document published last, with their events' columns."""
    return feed.collection_rows(spark, current_folder(spark, out)).select(*EVENT_COLUMNS, "feature")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def refresh_on_clock(publisher: Publisher, store: str, checkpoint: str, age: str, refresh: str = REFRESH,
                     clock: Callable[[], dt.datetime] = _utc_now) -> StreamingQuery:
    """Publish the window every refresh period until stopped, also while no event arrives."""
    def publish(_: DataFrame, batch_id: int) -> None:
        publish_window(publisher, store, age, clock().strftime("%Y-%m-%d %H:%M:%S"), batch_id)
    ticks = publisher.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(processingTime=refresh).start())


def start_live_map_feed(spark: SparkSession, events_stream: DataFrame, store: str, snapshots: str,
                        checkpoint: str, age: str = "all", refresh: str = REFRESH,
                        clock: Callable[[], dt.datetime] = _utc_now) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the store writer and the refresh clock on detected events; both run until stopped."""
    writer = store_events(events_stream, store, f"{checkpoint}/store", {"processingTime": refresh})
    return writer, refresh_on_clock(Publisher(spark, snapshots), store, f"{checkpoint}/clock", age, refresh, clock)


def start_live_event_map(raw_stream: DataFrame, model: PipelineModel, store: str, snapshots: str, checkpoint: str,
                         age: str = "all", refresh: str = REFRESH, clock: Callable[[], dt.datetime] = _utc_now,
                         languages=("en",), boxes=INGEST_BOXES) -> tuple[StreamingQuery, StreamingQuery]:
    """The whole service: raw messages to classified events to the map's document, until stopped."""
    writer = store_detected_events(raw_stream, model, store, f"{checkpoint}/store", {"processingTime": refresh}, languages, boxes)
    publisher = Publisher(raw_stream.sparkSession, snapshots)
    return writer, refresh_on_clock(publisher, store, f"{checkpoint}/clock", age, refresh, clock)


# ------------------------------------------------------- event table of files

def merge_event_table(lines_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append new event files' lines to an event table keyed by id (see ``merged_events``)."""
    def decoded(batch: DataFrame) -> DataFrame:
        return event_json.events_from_lines(batch, keep=["file_name", "line_no"]).where(F.col("id").isNotNull())
    return appending_sink(lines_stream, table, checkpoint, trigger, prepare=decoded)


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Each file line once, so that reading a file again changes nothing."""
    return rows.dropDuplicates(["file_name", "line_no"])


def merged_events(spark: SparkSession, table: str) -> DataFrame:
    """One row per event id: the copy in the smallest file name, then line number, and its number of lines."""
    lines = distinct_lines(appended_rows(spark, table)).withColumn("_pos", F.struct("file_name", "line_no"))
    return latest_by(lines, ["id"], "_pos", EVENT_COLUMNS[1:], copies="copies", smallest=True)


def compact_event_table(spark: SparkSession, table: str) -> int:
    """Merge the batches so far, dropping lines that were read again."""
    return compact(spark, table, distinct_lines)
