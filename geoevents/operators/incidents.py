"""Incidents: events of one category that lie close in time and place, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.text import hashtags
from geoevents.operators.components import smallest_of_component

EARTH_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube(km: float) -> list[Column]:
    """The cube of the given side that holds the point (lat, lon) on the globe: the same rule at poles and date line."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_KM / km).alias(name) for axis, name in zip(axes, ("x", "y", "z"))]


def spot_links(spots: DataFrame, length: int, km: float) -> DataFrame:
    """Pairs (a, b) of spots of one prediction that are ``km`` apart at most and have events within ``length`` microseconds."""
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    near = (spots.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps)).withColumn("dz", F.explode(steps))
            .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("prediction", (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"), (F.col("z") + F.col("dz")).alias("z"),
                    (F.col("slot") + F.col("later")).alias("slot"), "later", F.col("spot").alias("a"), F.col("last").alias("a_last"),
                    F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon")))
    # The copies of each spot look as small as the spots to the optimizer, which would send them all through the driver.
    pairs = near.join(spots.hint("merge"), ["prediction", "x", "y", "z", "slot"]).where(
        ((F.col("later") == 1) & (F.col("first") - F.col("a_last") <= length)) | ((F.col("later") == 0) & (F.col("a") < F.col("spot"))))
    return pairs.where(distance_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon")) <= km).select("a", F.col("spot").alias("b"))


def incident_members(events: DataFrame, seconds: int = 600, km: float = 5.0) -> DataFrame:
    """(id, incident_id) of every event with a time, point and prediction.

    Events are linked if their predictions are equal, their times differ by
    ``seconds`` at most and their places by ``km`` at most.  An incident is named
    by its smallest event id.
    """
    placed = events.select("id", "prediction", F.unix_micros("time").alias("time"), F.col("latitude").cast("double").alias("lat"),
                           F.col("longitude").cast("double").alias("lon")).dropna()
    length = seconds * 1_000_000
    placed = placed.withColumn("slot", F.floor(F.col("time") / length))
    place = ["prediction", "lat", "lon", "slot"]
    # Events at one point within one slot are always linked, so a busy place is one row a slot.
    spots = placed.groupBy(*place).agg(F.min("id").alias("spot"), F.min("time").alias("first"), F.max("time").alias("last"))
    spots = spots.select("*", *cube(km))
    roots = smallest_of_component(spot_links(spots, length, km)).withColumnRenamed("node", "spot")
    named = spots.select(*place, "spot").join(roots, "spot", "left").select(*place, F.coalesce("root", "spot").alias("incident_id"))
    return placed.join(named, place).select("id", "incident_id")


def incidents(events: DataFrame, members: DataFrame) -> DataFrame:
    """One row per incident: its category, extent in time, mean point, number of events and most used hashtag."""
    joined = events.join(members, "id")
    tags = (joined.select("incident_id", F.explode(F.array_distinct(F.transform(hashtags(F.col("text")), F.lower))).alias("hashtag"))
            .groupBy("incident_id", "hashtag").agg((-F.count("*")).alias("rank")))
    most_used = tags.groupBy("incident_id").agg(F.min(F.struct("rank", "hashtag"))["hashtag"].alias("hashtag"))
    return (joined.groupBy("incident_id").agg(
        F.min("prediction").alias("prediction"), F.count("*").alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.avg(F.col("latitude").cast("double")).alias("latitude"), F.avg(F.col("longitude").cast("double")).alias("longitude"))
        .join(most_used, "incident_id", "left"))
