"""Jobs over the raw message feed: collection, quality, dedupe, upserts, arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoevents import schemas
from geoevents.functions.geo import INGEST_BOXES
from geoevents.operators import ingest
from geoevents.operators.keyed import current_posts, latest_by, post_changes
from geoevents.session import run_folder
from geoevents.sources import post_csv, sinks, tables
from geoevents.streaming import jobs
from geoevents.streaming.appended import appended_rows
from geoevents.streaming.runner import await_done


def collect_posts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw feed into English posts of the two ingest boxes, as CSV part files.

    Returns the CSV files read back with the post schema.
    """
    folder = run_folder(spark, "collect_posts")
    out = f"{folder}/tweets"
    query = jobs.collect_posts(tables.raw_line_stream(spark, base), out, f"{folder}/checkpoint")
    await_done(query)
    return post_csv.read_posts_csv(spark, out)


def stream_located_posts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw feed into located posts of any language; returns the sink's rows."""
    folder = run_folder(spark, "stream_located_posts")
    out = f"{folder}/posts"
    await_done(jobs.located_posts(tables.raw_line_stream(spark, base), out, f"{folder}/checkpoint"))
    return spark.read.schema(schemas.POST).parquet(out)


def posts_lines_sink(spark: SparkSession, base: str) -> DataFrame:
    """Located posts written as JSON text lines; returns the lines as written."""
    folder = run_folder(spark, "posts_lines")
    posts = ingest.located_posts(tables.raw_lines(spark, base))
    sinks.posts_lines_sink(posts, folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def ingest_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """How many raw lines the collector keeps, and why it drops the others."""
    return (ingest.ingest_reason(tables.raw_lines(spark, base))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))


def region_boxes(spark: SparkSession, base: str, names) -> list[tuple[float, float, float, float]]:
    """The boxes (west, south, east, north) of the named regions."""
    rows = tables.read_table(spark, base, "regions").where(F.col("name").isin(*names)).collect()
    if missing := set(names) - {row["name"] for row in rows}:
        raise ValueError(f"unknown regions: {', '.join(sorted(missing))}")
    return [(row["west"], row["south"], row["east"], row["north"]) for row in rows]


def ingested(spark: SparkSession, base: str, languages, boxes) -> str:
    """Run the ingest job over the raw feed; returns the folder of its outputs."""
    folder = run_folder(spark, "ingest_feed")
    await_done(jobs.ingest_feed(tables.raw_line_stream(spark, base), folder, f"{folder}/checkpoint", None, languages, boxes))
    return folder


def ingest_feed(spark: SparkSession, base: str, languages=("en",), regions=("ne_usa", "uk")) -> DataFrame:
    """Store the posts of chosen languages and regions as CSV and quarantine lines that are no posts, in one stream.

    Returns what became of each line: kept, filtered or quarantined, with the
    columns of kept posts.
    """
    folder = ingested(spark, base, languages, region_boxes(spark, base, regions))
    return appended_rows(spark, f"{folder}/lines").select("seq", "outcome", *ingest.POST_COLUMNS)


def quarantine_raw_messages(spark: SparkSession, base: str) -> DataFrame:
    """The ingest job's quarantine: lines that are not posts, with the reason; the good ones go to its post output."""
    folder = ingested(spark, base, ("en",), INGEST_BOXES)
    return appended_rows(spark, f"{folder}/quarantine").select("seq", "received_at", "reason", "value")


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    return ingest.accepted_posts(tables.raw_lines(spark, base))


def dedupe_raw_posts(spark: SparkSession, base: str) -> DataFrame:
    """One current row per post id: the message with the largest seq, and how many copies."""
    posts = _accepted(spark, base).where(F.col("id").isNotNull())
    cols = ["seq", "received_at", "time", "latitude", "longitude", "text", "lang", "retweet_count"]
    return latest_by(posts, ["id"], "seq", cols, copies="copies").select(
        "id", *cols, "copies")


def upsert_posts_table(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed, batch by batch, into a table keyed by id, honouring delete notices."""
    folder = run_folder(spark, "posts_table")
    query = jobs.upsert_posts(tables.raw_line_stream(spark, base), f"{folder}/table", f"{folder}/checkpoint")
    await_done(query)
    return jobs.posts_table(spark, f"{folder}/table")


def upsert_posts_batch(spark: SparkSession, base: str) -> DataFrame:
    """The same table computed in one batch over the whole feed."""
    return current_posts(post_changes(tables.raw_lines(spark, base)))


def stream_dedup_posts(spark: SparkSession, base: str) -> DataFrame:
    """Located posts with redeliveries removed: each id emitted once, first copy by seq."""
    folder = run_folder(spark, "stream_dedup_posts")
    out = f"{folder}/posts"
    await_done(jobs.dedup_posts(tables.raw_line_stream(spark, base), out, f"{folder}/checkpoint"))
    return spark.read.parquet(out).select("id", "seq", "time", "latitude", "longitude", "text")  # drops batch


def coordinate_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Posts per day by how they are located: exact point, place centroid or none."""
    return (_accepted(spark, base)
            .select(F.to_date("time").alias("day"), F.col("point_source").alias("source"))
            .groupBy("day", "source").agg(F.count(F.lit(1)).alias("posts")))


def place_summary(spark: SparkSession, base: str) -> DataFrame:
    """Activity per tagged place; the busiest places stand out."""
    posts = _accepted(spark, base).where(F.col("place_id").isNotNull())
    return (posts.groupBy(F.col("place_id"))
            .agg(F.max_by("place_full_name", "seq").alias("full_name"),
                 F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("id").alias("posts"),
                 F.countDistinct("user_id").alias("users"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))


def top_posters(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The accounts that post most (distinct post ids), to spot bots and alert accounts."""
    posts = _accepted(spark, base).where(F.col("user_id").isNotNull() & F.col("id").isNotNull())
    per_user = (posts.groupBy("user_id")
                .agg(F.countDistinct("id").alias("posts"),
                     F.max_by("screen_name", "seq").alias("screen_name")))
    top = per_user.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(n)
    # The top-k is taken before ranking, so the single-partition window sees n rows.
    return top.select(F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("user_id").asc()))
                      .alias("rank"), "user_id", "screen_name", "posts")


def _delays(spark: SparkSession, base: str) -> DataFrame:
    posts = _accepted(spark, base).where(F.col("time").isNotNull())
    return posts.withColumn(
        "delay", F.unix_timestamp("received_at") - F.unix_timestamp("time"))


def late_arrivals_report(spark: SparkSession, base: str, late_after_s: int = 600) -> DataFrame:
    """How late posts reach the feed, per hour of posting time."""
    return (_delays(spark, base)
            .groupBy(F.date_trunc("hour", "time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_posts"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("early_posts"),
                 F.max("delay").alias("max_delay_seconds")))


def arrival_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and tail delays per day of arrival (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("delay").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (_delays(spark, base)
            .groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("day", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def missed_message_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Messages the feed says it withheld, per hour of arrival, from its limit notices."""
    from geoevents.functions.messages import limit_track
    notices = limit_track(tables.raw_lines(spark, base))
    return (notices.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("notices"), F.max("track").alias("max_track")))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  Each
# constant states what the job above it returns, as an independent check.

# Every raw line with its decoded fields: is_object, is_post, id, time, text,
# lang, user and place fields, and the resolved point (source, lon, lat).
FEED_LINES_SQL = r"""
SELECT seq, received_at, value, is_object,
       is_object AND list_has_all(keys, ['id', 'created_at', 'text', 'coordinates', 'place']) AS is_post,
       keys, o,
       TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS id,
       try_strptime(json_extract_string(o, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y') AS time,
       regexp_replace(
           replace(replace(replace(replace(replace(json_extract_string(o, '$.text'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
           '[\r\n]', ' ', 'g') AS text,
       json_extract_string(o, '$.lang') AS lang,
       TRY_CAST(json_extract_string(o, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(o, '$.user.screen_name') AS screen_name,
       json_extract_string(o, '$.place.id') AS place_id,
       json_extract_string(o, '$.place.full_name') AS place_full_name,
       CASE WHEN has_point THEN 'point' WHEN has_centroid THEN 'place' ELSE 'none' END AS point_source,
       CASE WHEN has_point THEN px WHEN has_centroid THEN cx ELSE 0.0 END AS lon,
       CASE WHEN has_point THEN py WHEN has_centroid THEN cy ELSE 0.0 END AS lat
FROM (
  SELECT *,
         coalesce(json_type(o, '$.coordinates') <> 'NULL', false) AS has_point,
         TRY_CAST(json_extract(o, '$.coordinates.coordinates[0]') AS DOUBLE) AS px,
         TRY_CAST(json_extract(o, '$.coordinates.coordinates[1]') AS DOUBLE) AS py,
         coalesce(cx IS NOT NULL AND cy IS NOT NULL, false) AS has_centroid
  FROM (
    SELECT *,
           CASE WHEN ring_len >= 4 THEN (((TRY_CAST(json_extract(ring, '$[0][0]') AS DOUBLE)
                + TRY_CAST(json_extract(ring, '$[1][0]') AS DOUBLE)) + TRY_CAST(json_extract(ring, '$[2][0]') AS DOUBLE))
                + TRY_CAST(json_extract(ring, '$[3][0]') AS DOUBLE)) / 4 END AS cx,
           CASE WHEN ring_len >= 4 THEN (((TRY_CAST(json_extract(ring, '$[0][1]') AS DOUBLE)
                + TRY_CAST(json_extract(ring, '$[1][1]') AS DOUBLE)) + TRY_CAST(json_extract(ring, '$[2][1]') AS DOUBLE))
                + TRY_CAST(json_extract(ring, '$[3][1]') AS DOUBLE)) / 4 END AS cy
    FROM (
      SELECT *,
             json_extract(o, '$.place.bounding_box.coordinates[0]') AS ring,
             CASE WHEN json_type(o, '$.place.bounding_box.coordinates[0]') = 'ARRAY'
                  THEN json_array_length(o, '$.place.bounding_box.coordinates[0]') END AS ring_len
      FROM (
        SELECT *, CASE WHEN is_object THEN j END AS o
        FROM (
          SELECT *, coalesce(json_type(j) = 'OBJECT'
                             AND len(json_keys(j)) = len(list_distinct(json_keys(j))), false) AS is_object,
                 json_keys(j) AS keys
          FROM (SELECT seq, received_at, value, CASE WHEN json_valid(value) THEN value END AS j
                FROM raw_posts))))))
"""

FEED_POSTS_SQL = f"SELECT * FROM ({FEED_LINES_SQL}) WHERE is_post"

INGEST_QUALITY_REPORT_SQL = f"""
SELECT reason, count(*) AS messages FROM (
  SELECT CASE WHEN NOT is_object THEN 'malformed'
              WHEN NOT is_post THEN 'not_post'
              WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
              WHEN lon = 0 AND lat = 0 THEN 'unlocated'
              WHEN NOT ((lon BETWEEN -74.44 AND -73.44 AND lat BETWEEN 40.23 AND 41.23)
                     OR (lon BETWEEN -10.85 AND 2.02 AND lat BETWEEN 49.82 AND 59.48)) THEN 'outside_regions'
              ELSE 'kept' END AS reason
  FROM ({FEED_LINES_SQL}))
GROUP BY reason
"""

COORDINATE_SOURCE_MIX_SQL = f"""
SELECT CAST(time AS DATE) AS day, point_source AS source, count(*) AS posts
FROM ({FEED_POSTS_SQL}) GROUP BY ALL
"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT date_trunc('hour', time) AS hour, count(*) AS posts,
       count(*) FILTER (WHERE delay > 600) AS late_posts, count(*) FILTER (WHERE delay < 0) AS early_posts,
       max(delay) AS max_delay_seconds
FROM (SELECT time, epoch(CAST(received_at AS TIMESTAMP)) - epoch(time) AS delay
      FROM ({FEED_POSTS_SQL}) WHERE time IS NOT NULL)
GROUP BY ALL
"""

MISSED_MESSAGE_ESTIMATE_SQL = f"""
SELECT date_trunc('hour', CAST(received_at AS TIMESTAMP)) AS hour, count(*) AS notices,
       max(CASE WHEN json_type(o, '$.limit.track') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(o, '$.limit.track') AS BIGINT) END) AS max_track
FROM ({FEED_LINES_SQL})
WHERE json_type(o, '$.limit') = 'OBJECT'
GROUP BY ALL
"""

TOP_POSTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, posts
FROM (SELECT user_id, arg_max(screen_name, seq) AS screen_name, count(DISTINCT id) AS posts
      FROM ({FEED_POSTS_SQL}) WHERE user_id IS NOT NULL AND id IS NOT NULL GROUP BY user_id)
ORDER BY posts DESC, user_id LIMIT 20
"""

PLACE_SUMMARY_SQL = f"""
SELECT place_id, arg_max(place_full_name, seq) AS full_name, count(*) AS messages, count(DISTINCT id) AS posts,
       count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time
FROM ({FEED_POSTS_SQL}) WHERE place_id IS NOT NULL GROUP BY place_id
"""

DEDUPE_RAW_POSTS_SQL = f"""
SELECT id, arg_max(seq, seq) AS seq, arg_max(CAST(received_at AS TIMESTAMP), seq) AS received_at,
       arg_max(time, seq) AS time, arg_max(CAST(lat AS FLOAT), seq) AS latitude,
       arg_max(CAST(lon AS FLOAT), seq) AS longitude, arg_max(text, seq) AS text, arg_max(lang, seq) AS lang,
       arg_max(CASE WHEN json_type(o, '$.retweet_count') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(o, '$.retweet_count') AS BIGINT) END, seq) AS retweet_count,
       count(*) AS copies
FROM ({FEED_POSTS_SQL}) WHERE id IS NOT NULL GROUP BY id
"""

STREAM_LOCATED_POSTS_SQL = f"""
SELECT id, time, CAST(lat AS FLOAT) AS latitude, CAST(lon AS FLOAT) AS longitude, text
FROM ({FEED_POSTS_SQL}) WHERE NOT (lon = 0 AND lat = 0)
"""

COLLECT_POSTS_SQL = f"""
SELECT id, time, CAST(lat AS FLOAT) AS latitude, CAST(lon AS FLOAT) AS longitude, text
FROM ({FEED_POSTS_SQL})
WHERE lang = 'en' AND ((lon BETWEEN -74.44 AND -73.44 AND lat BETWEEN 40.23 AND 41.23)
                    OR (lon BETWEEN -10.85 AND 2.02 AND lat BETWEEN 49.82 AND 59.48))
"""

# $languages and $regions are lists of languages and of names in the table regions.
INGEST_FEED_SQL = f"""
SELECT seq, outcome, CASE WHEN outcome = 'kept' THEN id END AS id, CASE WHEN outcome = 'kept' THEN time END AS time,
       CASE WHEN outcome = 'kept' THEN CAST(lat AS FLOAT) END AS latitude,
       CASE WHEN outcome = 'kept' THEN CAST(lon AS FLOAT) END AS longitude, CASE WHEN outcome = 'kept' THEN text END AS text
FROM (
  SELECT *, CASE WHEN NOT is_post THEN 'quarantined'
                 WHEN list_contains($languages, lang) AND NOT (lon = 0 AND lat = 0) AND EXISTS (
                      SELECT 1 FROM regions r WHERE list_contains($regions, r.name)
                      AND lon BETWEEN r.west AND r.east AND lat BETWEEN r.south AND r.north) THEN 'kept'
                 ELSE 'filtered' END AS outcome
  FROM ({FEED_LINES_SQL}))
"""

QUARANTINE_RAW_MESSAGES_SQL = f"""
SELECT seq, CAST(received_at AS TIMESTAMP) AS received_at,
       CASE WHEN NOT is_object THEN 'malformed' WHEN list_contains(keys, 'limit') THEN 'limit_notice'
            WHEN list_contains(keys, 'delete') THEN 'delete_notice' ELSE 'missing_key' END AS reason, value
FROM ({FEED_LINES_SQL}) WHERE NOT is_post
"""

# The latest post of each id that wasn't deleted after it, with its point in double precision.
CURRENT_POSTS_SQL = f"""
SELECT * FROM (
  SELECT id, max(seq) AS last_seq, arg_max(kind, seq) AS kind, arg_max(time, seq) AS time,
         arg_max(lat, seq) AS lat, arg_max(lon, seq) AS lon, arg_max(text, seq) AS text, arg_max(lang, seq) AS lang
  FROM (SELECT id, seq, 'post' AS kind, time, lat, lon, text, lang FROM ({FEED_POSTS_SQL}) WHERE id IS NOT NULL
        UNION ALL
        SELECT TRY_CAST(json_extract_string(o, '$.delete.status.id') AS BIGINT), seq, 'delete', NULL, NULL, NULL,
               NULL, NULL FROM ({FEED_LINES_SQL})
        WHERE TRY_CAST(json_extract_string(o, '$.delete.status.id') AS BIGINT) IS NOT NULL)
  GROUP BY id)
WHERE kind = 'post'
"""

UPSERT_POSTS_TABLE_SQL = f"""
SELECT id, last_seq, time, CAST(lat AS FLOAT) AS latitude, CAST(lon AS FLOAT) AS longitude, text, lang
FROM ({CURRENT_POSTS_SQL})
"""

STREAM_DEDUP_POSTS_SQL = f"""
SELECT id, min(seq) AS seq, arg_min(time, seq) AS time, arg_min(CAST(lat AS FLOAT), seq) AS latitude,
       arg_min(CAST(lon AS FLOAT), seq) AS longitude, arg_min(text, seq) AS text
FROM ({FEED_POSTS_SQL}) WHERE id IS NOT NULL AND NOT (lon = 0 AND lat = 0) GROUP BY id
"""
