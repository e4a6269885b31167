"""The detector's output folder of JSON-line events.

``map_feed`` reads only data files: ``*.json`` directly in the folder, not
hidden, not in a subfolder.  Lines that are not a JSON object are skipped and
absent keys read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents import schemas
from geoevents.functions.messages import field, is_single_object, wrapped_variant

EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
EVENT_FOLDER = "classified_data"


def file_kind(file_name: Column, folder: str = EVENT_FOLDER) -> Column:
    """'data', 'hidden', 'subfolder' or 'other' for a path under the event folder."""
    prefix = folder.rstrip("/") + "/"
    rest = F.when(file_name.startswith(prefix), F.substring(file_name, len(prefix) + 1, 1 << 20))
    base = F.element_at(F.split(file_name, "/"), -1)
    return (F.when(base.startswith("."), F.lit("hidden"))
             .when(rest.isNotNull() & F.instr(rest, "/").__gt__(0), F.lit("subfolder"))
             .when(rest.isNotNull() & rest.endswith(".json"), F.lit("data"))
             .otherwise(F.lit("other")))


def decode_event_line(line: Column) -> Column:
    """struct of the EVENT fields, or null when the line is not one JSON object."""
    v = wrapped_variant(line)
    return F.when(
        is_single_object(line, v),
        F.struct(
            field(v, ".id", "bigint").alias("id"),
            F.try_to_timestamp(field(v, ".time", "string"), F.lit(EVENT_TIME_FORMAT)).alias("time"),
            field(v, ".latitude", "float").alias("latitude"),
            field(v, ".longitude", "float").alias("longitude"),
            field(v, ".text", "string").alias("text"),
            field(v, ".prediction", "double").alias("prediction"),
        ))


def events_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Event rows from captured ``file_name, line_no, line`` rows of data files."""
    return (lines.where(file_kind(F.col("file_name")) == "data")
                 .withColumn("_e", decode_event_line(F.col("line")))
                 .where(F.col("_e").isNotNull())
                 .select(*(keep or []), "_e.*"))


def decoded(lines: DataFrame) -> DataFrame:
    """Events from text lines: broken lines go, and a field of the wrong type is null."""
    return lines.select(decode_event_line(F.col("value")).alias("_e")).where(F.col("_e").isNotNull()).select("_e.*")


def events_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of an event folder written by the detector's JSON sink.

    Spark's reader skips hidden and ``_``-prefixed files and honours a sink's
    commit log; the glob keeps only ``.json`` files and no subfolders are read.
    """
    return decoded(spark.read.option("pathGlobFilter", "*.json").text(folder))
