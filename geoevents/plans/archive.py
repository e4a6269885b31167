"""Batch reads of the captured posts archive: typed scan, sample and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.operators.keyed import latest_by
from geoevents.operators.sampling import preview, sample_n
from geoevents.session import remove_folder, run_folder
from geoevents.sources import post_csv, tables
from geoevents.streaming.snapshots import Publisher, current_folder

ARCHIVE_COLUMNS = ["tweet_id", "timestamp", "lat", "lon", "tweet"]

ARCHIVED = "id bigint, time timestamp, latitude double, longitude double, text string, day date, copies bigint"
ROUTED = ("file_name string, line_no bigint, line string, id bigint, time timestamp, latitude double, longitude double, "
          "text string, good boolean")


def archive_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """The captured posts archive as typed columns."""
    return post_csv.archive_from_lines(tables.read_lines_table(spark, base, "post_lines"))


def sample_posts(spark: SparkSession, base: str, n: int = 30, seed: int = 0) -> DataFrame:
    """A reproducible random sample of n archived posts, without replacement."""
    return sample_n(archive_csv_scan(spark, base), n, seed, ARCHIVE_COLUMNS)


def preview_posts(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first n archived posts by id."""
    return preview(archive_csv_scan(spark, base), n, F.col("tweet_id").asc_nulls_last())


def write_archive(lines: DataFrame, folder: str) -> None:
    """Write captured lines as ``posts``, one row per id and partitioned by day, and ``rejected`` lines.

    Of an id's good lines the one in the smallest file name, then line number,
    counts; ``copies`` is their number.
    """
    spark, staged = lines.sparkSession, f"{folder}/routed"
    # Lines are parsed once; both tables are written from the result.
    post_csv.routed_lines(lines).write.partitionBy("good").parquet(staged)
    routed = spark.read.schema(ROUTED).parquet(staged)
    good = routed.where("good").withColumn("_at", F.struct("file_name", "line_no"))
    posts = latest_by(good, ["id"], "_at", ["time", "latitude", "longitude", "text"], copies="copies", smallest=True)
    (posts.select("id", "time", "latitude", "longitude", "text", F.to_date("time").alias("day"), "copies")
     .hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/posts"))
    routed.where("NOT good").select("file_name", "line_no", "line").write.parquet(f"{folder}/rejected")
    remove_folder(spark, staged)


def load_archive_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the captured CSV archive into a table with one row per post, and set aside the lines that don't fit.

    A load replaces all that an earlier one left under ``out``, days without
    posts included; its readers aren't disturbed.
    """
    out = out or run_folder(spark, "archive_table")
    lines = tables.read_lines_table(spark, base, "post_lines")
    Publisher(spark, out).publish(0, lambda folder: write_archive(lines, folder))
    return archive_table(spark, out)


def archive_table(spark: SparkSession, out: str) -> DataFrame:
    """The posts of the last load."""
    return spark.read.schema(ARCHIVED).parquet(f"{current_folder(spark, out)}/posts").select(
        "id", "time", "latitude", "longitude", "text", "day", "copies")


def rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines that the last load set aside, unchanged."""
    return spark.read.parquet(f"{current_folder(spark, out)}/rejected")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

# Captured CSV lines of data files split into five text fields: a field is a
# quoted run (doubled quotes inside) or a run without ';'.  A quoted run with
# anything after it before the next ';' is read raw up to that ';', as Spark's
# parser does with a quote it cannot close.  Empty text is null.
ARCHIVE_FIELDS_SQL = r"""
SELECT file_name, line_no, line,
       list_transform(regexp_extract_all(line, '(?:^|;)((?:"(?:[^"]|"")*")?[^;]*)', 1),
                      lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                     THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS f
FROM post_lines
WHERE line IS NOT NULL AND line <> ''
  AND NOT starts_with(regexp_extract(file_name, '[^/]*$'), '.')
  AND NOT starts_with(regexp_extract(file_name, '[^/]*$'), '_')
"""

ARCHIVE_CSV_SCAN_SQL = rf"""
SELECT TRY_CAST(f[1] AS BIGINT) AS tweet_id, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS timestamp,
       CASE WHEN regexp_full_match(f[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(f[3] AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(f[4], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(f[4] AS DOUBLE) END AS lon, nullif(f[5], '') AS tweet
FROM ({ARCHIVE_FIELDS_SQL})
"""

NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

LOAD_ARCHIVE_TABLE_SQL = rf"""
SELECT id, arg_min(time, place) AS time, arg_min(lat, place) AS latitude, arg_min(lon, place) AS longitude,
       arg_min({{'text': text}}, place).text AS text, CAST(arg_min(time, place) AS DATE) AS day, count(*) AS copies
FROM (
  SELECT (file_name, line_no) AS place, TRY_CAST(f[1] AS BIGINT) AS id,
         coalesce(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), try_strptime(f[2], '%a %b %d %H:%M:%S +0000 %Y')) AS time,
         CASE WHEN regexp_full_match(f[3], '{NUMBER_PATTERN}') THEN TRY_CAST(f[3] AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(f[4], '{NUMBER_PATTERN}') THEN TRY_CAST(f[4] AS DOUBLE) END AS lon, nullif(f[5], '') AS text
  FROM ({ARCHIVE_FIELDS_SQL}) WHERE len(f) = 5)
WHERE id IS NOT NULL AND time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY id
"""
