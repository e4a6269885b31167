"""Captured posts as ';'-separated CSV: parsing, scanning and the stream source.

The collector writes ``id;yyyy-MM-dd HH:mm:ss;latitude;longitude;text`` with
quotes doubled.  Lines may come from files (batch or stream) or from a table of
captured lines (``file_name, line_no, line``); both are parsed by the same
expressions.  Fields are split as text and typed one by one, so one field that
does not convert becomes null without spoiling the rest of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents import schemas
from geoevents.functions.messages import parse_created_at

CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Reading files this package wrote: an empty unquoted field is null and a
# quoted "" is the empty string, so both survive a round trip.
ROUND_TRIP_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "",
                      "timestampFormat": schemas.CSV_TIME_FORMAT}


def is_data_file(file_name: Column) -> Column:
    """Files whose base name starts with '.' or '_' are hidden or bookkeeping."""
    base = F.element_at(F.split(file_name, "/"), -1)
    return ~(base.startswith(".") | base.startswith("_"))


def split_fields(line: Column) -> Column:
    return F.from_csv(line, schemas.CSV_TEXT_FIELDS, CSV_OPTIONS)


def to_time(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(schemas.CSV_TIME_FORMAT))


def to_number(c: str, kind: str) -> Column:
    """A plain decimal number; null for anything else, such as nan, inf or 40.5d, which a cast would take."""
    return F.when(F.col(c).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.expr(f"try_cast({c} as {kind})"))


def parse_post_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the five text fields ``c0``..``c4`` of each non-empty CSV line."""
    return (df.where(F.col(line_col).isNotNull() & (F.length(line_col) > 0))
              .withColumn("_f", split_fields(F.col(line_col)))
              .select("*", *[F.col(f"_f.c{i}").alias(f"c{i}") for i in range(5)])
              .drop("_f"))


def typed_posts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fields c0..c4 typed as the detector's post schema (float coordinates)."""
    return df.select(*(keep or []),
                     F.expr("try_cast(c0 as bigint)").alias("id"),
                     to_time(F.col("c1")).alias("time"),
                     to_number("c2", "float").alias("latitude"),
                     to_number("c3", "float").alias("longitude"),
                     F.col("c4").alias("text"))


def typed_archive(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fields c0..c4 typed as the offline archive (double coordinates)."""
    return df.select(*(keep or []),
                     F.expr("try_cast(c0 as bigint)").alias("tweet_id"),
                     to_time(F.col("c1")).alias("timestamp"),
                     to_number("c2", "double").alias("lat"),
                     to_number("c3", "double").alias("lon"),
                     F.col("c4").alias("tweet"))


def captured_lines(lines: DataFrame) -> DataFrame:
    """Captured file lines that belong to data files."""
    return lines.where(is_data_file(F.col("file_name")))


def posts_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Captured ``file_name, line_no, line`` rows to typed posts."""
    return typed_posts(parse_post_fields(captured_lines(lines)), keep)


def archive_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return typed_archive(parse_post_fields(captured_lines(lines)), keep)


def archive_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder of captured CSV files as the typed archive."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return typed_archive(parse_post_fields(lines))


def stream_csv_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of headerless ';' CSV post files (the detector's input).

    Fields are typed as those of captured lines are, so ``nan`` is no coordinate.
    """
    reader = spark.readStream.schema(schemas.CSV_TEXT_FIELDS).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed_posts(reader.csv(folder))


def routed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty captured lines with their fields and whether they are ``good``.

    A good line has exactly five fields, of which id, time and coordinates all
    convert; its time may also have the feed's form, and its text may be empty.
    """
    known = lines.where((F.length("line") > 0) & is_data_file(F.col("file_name")))
    fields = F.from_csv("line", f"{schemas.CSV_TEXT_FIELDS}, misfit string", {**CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"})
    split = known.select("file_name", "line_no", "line", F.inline(F.array(fields)))
    typed = split.select(
        "file_name", "line_no", "line", "misfit", F.expr("try_cast(c0 as bigint)").alias("id"),
        F.coalesce(to_time(F.col("c1")), parse_created_at(F.col("c1"))).alias("time"),
        to_number("c2", "double").alias("latitude"), to_number("c3", "double").alias("longitude"), F.col("c4").alias("text"))
    values = [F.col(name).isNotNull() for name in ("id", "time", "latitude", "longitude")]
    return typed.withColumn("good", F.col("misfit").isNull() & values[0] & values[1] & values[2] & values[3]).drop("misfit")


def read_posts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read back post CSV files written by :func:`geoevents.sources.sinks.posts_csv_sink`."""
    return spark.read.schema(schemas.POST).options(**ROUND_TRIP_OPTIONS).csv(folder)


def labelled_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of headerless ``label;text`` training files."""
    return spark.read.schema(schemas.LABELLED).options(**CSV_OPTIONS).csv(path)
