"""Jobs that place posts in named region boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.operators import ingest
from geoevents.plans.ingest import FEED_POSTS_SQL
from geoevents.operators.regions import assign_regions as assign
from geoevents.session import run_folder
from geoevents.sources import tables
from geoevents.streaming import appended, jobs
from geoevents.streaming.runner import await_done


def regions_table(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "regions")


def located_messages(spark: SparkSession, base: str) -> DataFrame:
    """Located posts of any language with their line's seq and the decoded message fields."""
    return ingest.drop_unlocated(ingest.accepted_posts(tables.raw_lines(spark, base)))


def region_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per (located post line, containing region), points in double precision."""
    return assign(located_messages(spark, base), regions_table(spark, base))


def assign_regions(spark: SparkSession, base: str) -> DataFrame:
    """Tag every located post with each named region box that contains it."""
    return region_rows(spark, base).select("seq", "id", "region")


def language_mix_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Which languages are posted in each region (distinct posts and their share)."""
    rows = region_rows(spark, base).where(F.col("id").isNotNull())
    # One pass: distinct posts per (region, lang) and per region as two grouping sets.
    sets = (rows.rollup("region", "lang")
            .agg(F.countDistinct("id").alias("posts"), F.grouping_id().alias("_level"))
            .where(F.col("region").isNotNull() | (F.col("_level") < 2)))
    per_lang = sets.where(F.col("_level") == 0).drop("_level")
    per_region = sets.where(F.col("_level") == 1).select("region", F.col("posts").alias("_region_posts"))
    return (per_lang.join(per_region, "region")
            .select("region", "lang", "posts", (F.col("posts") / F.col("_region_posts")).alias("share")))


def approx_distinct_posters(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting accounts per region and day (HyperLogLog++)."""
    rows = region_rows(spark, base).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    return (rows.groupBy("region", F.to_date("time").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def posts_per_region_hour(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts per region and hour of posting time."""
    rows = region_rows(spark, base).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    return (rows.groupBy("region", F.date_trunc("hour", "time").alias("hour"))
            .agg(F.countDistinct("id").alias("posts")))


def stream_region_window_counts(spark: SparkSession, base: str, minutes: int = 10) -> DataFrame:
    """Running post counts per region in ten-minute windows, redeliveries removed, as a stream."""
    folder = run_folder(spark, "region_window_counts")
    regions = regions_table(spark, base)
    seconds = minutes * 60

    def counts_of(batch: DataFrame) -> DataFrame:
        located = assign(jobs.new_first_copies(batch).where(F.col("time").isNotNull()), regions)
        start = F.timestamp_seconds(F.floor(F.unix_timestamp("time") / seconds) * seconds)
        return located.groupBy("region", start.alias("window_start")).agg(F.count(F.lit(1)).alias("posts"))

    stream = tables.raw_line_stream(spark, base)
    # State keeps the first copy's time and point of every id, but not its text.
    posts = ingest.drop_unlocated(ingest.accepted_posts(stream)).select("id", "seq", "time", "lon", "lat")
    table = f"{folder}/counts"
    await_done(appended.appending_sink(jobs.first_copies(posts), table, f"{folder}/checkpoint", output_mode="update", prepare=counts_of))
    return appended.appended_rows(spark, table).groupBy("region", "window_start").agg(F.sum("posts").alias("posts"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).



REGION_ROWS_SQL = f"""
SELECT p.*, r.name AS region
FROM ({FEED_POSTS_SQL}) p JOIN regions r
  ON p.lon BETWEEN r.west AND r.east AND p.lat BETWEEN r.south AND r.north
WHERE NOT (p.lon = 0 AND p.lat = 0)
"""

ASSIGN_REGIONS_SQL = f"SELECT seq, id, region FROM ({REGION_ROWS_SQL})"

POSTS_PER_REGION_HOUR_SQL = f"""
SELECT region, date_trunc('hour', time) AS hour, count(DISTINCT id) AS posts
FROM ({REGION_ROWS_SQL}) WHERE time IS NOT NULL AND id IS NOT NULL GROUP BY ALL
"""

LANGUAGE_MIX_BY_REGION_SQL = f"""
SELECT region, lang, count(DISTINCT id) AS posts,
       count(DISTINCT id) / any_value(region_posts) AS share
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY region) AS region_posts
      FROM ({REGION_ROWS_SQL}) WHERE id IS NOT NULL)
GROUP BY region, lang
"""

STREAM_REGION_WINDOW_COUNTS_SQL = f"""
WITH first AS (
  SELECT id, arg_min(time, seq) AS time, arg_min(lon, seq) AS lon, arg_min(lat, seq) AS lat
  FROM ({FEED_POSTS_SQL}) WHERE id IS NOT NULL AND NOT (lon = 0 AND lat = 0) GROUP BY id)
SELECT r.name AS region, CAST(to_timestamp(floor(epoch(f.time) / 600) * 600) AS TIMESTAMP) AS window_start,
       count(*) AS posts
FROM first f JOIN regions r ON f.lon BETWEEN r.west AND r.east AND f.lat BETWEEN r.south AND r.north
WHERE f.time IS NOT NULL GROUP BY ALL
"""
