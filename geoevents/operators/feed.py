"""Publishing detected events for the map: recency windows and GeoJSON.

The recency preset is resolved while the plan is built, so the age test is a
plain timestamp comparison Spark can push into scans of a time-partitioned
event store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.categories import category_name, category_style

# Recency presets of the map, in seconds; 'all' keeps every event.
AGE_PRESETS = {"1_min": 60, "10_min": 600, "30_min": 1800, "1_hour": 3600}
AGES = ["1_min", "10_min", "30_min", "1_hour", "all"]

FEATURE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def as_timestamp(as_of) -> Column:
    """A moment given as a column, datetime or text; None is the present second."""
    if as_of is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(as_of)))


def age_condition(age: str, as_of, time_col: str = "time") -> Column:
    """as_of - time <= preset seconds (future times pass, null time fails)."""
    if age == "all":
        return F.lit(True)
    if age not in AGE_PRESETS:
        return F.lit(False)
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {AGE_PRESETS[age]} SECONDS")
    return F.coalesce(F.col(time_col) >= cutoff, F.lit(False))


def filter_by_age(df: DataFrame, age: str = "all", as_of=None, time_col: str = "time") -> DataFrame:
    return df.where(age_condition(age, as_of, time_col))


def feature_struct() -> Column:
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct("id", F.date_format("time", FEATURE_TIME_FORMAT).alias("time"), "text", "prediction")
         .alias("properties"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("longitude"), F.col("latitude"), F.lit(1.0).cast("float")).alias("coordinates"))
         .alias("geometry"),
    )


def geojson_feature(df: DataFrame) -> DataFrame:
    """Add ``feature``: the event as GeoJSON Point feature text, nulls written as null."""
    return df.withColumn("feature", F.to_json(feature_struct(), {"ignoreNullFields": "false"}))


def feature_collection(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """FeatureCollection text per group, features sorted by id.

    The document is one value per group, so use it on bounded sets: a recency
    window or a category of one.  For an unbounded feed publish the feature
    rows themselves, one per line.
    """
    by = by or []
    grouped = features.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("id", "feature"))).alias("_f"))
    return grouped.select(*by, F.concat(
        F.lit(COLLECTION_HEAD),
        F.array_join(F.transform("_f", lambda s: s["feature"]), ","),
        F.lit(COLLECTION_END)).alias("collection"), F.size("_f").cast("bigint").alias("features"))


COLLECTION_HEAD, COLLECTION_END = '{"type":"FeatureCollection","features":[', "]}"


def write_collection(features: DataFrame, folder: str) -> None:
    """Write features as one FeatureCollection document of any size, sorted by id.

    The document is the text of the part files in ``document``, in order of
    their names; several tasks write it, one feature a line.  ``rows`` holds the
    same features as a table.  Without features the document has an empty list.
    """
    spark = features.sparkSession
    (features.orderBy("id", "feature").withColumn("place", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/rows"))
    collection_lines(spark, folder).orderBy("place").select("line").write.text(f"{folder}/document")


def collection_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The features of a written document, in no order, with their ``place`` in it."""
    return spark.read.parquet(f"{folder}/rows")


def collection_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The document's lines, in no order, with the ``place`` to sort them by."""
    rows = collection_rows(spark, folder)
    first = rows.agg(F.min("place")).first()[0]
    comma = F.when(F.col("place") == F.lit(first), "").otherwise(",")
    ends = spark.createDataFrame([(-1, COLLECTION_HEAD), ((1 << 63) - 1, COLLECTION_END)], "place bigint, line string")
    return rows.select("place", F.concat(comma, "feature").alias("line")).unionByName(ends)


def decorate(df: DataFrame) -> DataFrame:
    """Category name and marker style for each event."""
    style = category_style(F.col("prediction"))
    return df.select("*", category_name(F.col("prediction")).alias("category"),
                     style["icon"].alias("icon"), style["color"].alias("color"), style["size"].alias("size"))
