"""Point resolution and bounding boxes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two regions the collector keeps, as (west, south, east, north).
INGEST_BOXES = [(-74.44, 40.23, -73.44, 41.23), (-10.85, 49.82, 2.02, 59.48)]


def bbox_centroid(ring: Column) -> Column:
    """Mean of the first four vertices of a place's outer ring, as struct<lon, lat>.

    Rings with fewer than four vertices (or null parts) give null.
    """
    def axis(i: int) -> Column:
        first4 = [F.get(F.get(ring, k), i) for k in range(4)]
        total = first4[0] + first4[1] + first4[2] + first4[3]
        return F.when(F.size(ring) >= 4, total / 4.0)

    return F.struct(axis(0).alias("lon"), axis(1).alias("lat"))


def resolve_point(has_point: Column, point: Column, ring: Column) -> Column:
    """Exact point, else place centroid, else (0, 0); with the source it came from."""
    centroid = bbox_centroid(ring)
    centroid_ok = centroid["lon"].isNotNull() & centroid["lat"].isNotNull()
    source = (F.when(has_point, F.lit("point"))
               .when(F.coalesce(centroid_ok, F.lit(False)), F.lit("place"))
               .otherwise(F.lit("none")))
    lon = (F.when(has_point, F.get(point, 0))
            .when(F.coalesce(centroid_ok, F.lit(False)), centroid["lon"])
            .otherwise(F.lit(0.0)))
    lat = (F.when(has_point, F.get(point, 1))
            .when(F.coalesce(centroid_ok, F.lit(False)), centroid["lat"])
            .otherwise(F.lit(0.0)))
    return F.struct(source.alias("source"), lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def in_box(lon: Column, lat: Column, west, south, east, north) -> Column:
    """Edges included; a box with west > east or south > north holds nothing."""
    def c(x):
        return x if isinstance(x, Column) else F.lit(float(x))
    return (lon >= c(west)) & (lon <= c(east)) & (lat >= c(south)) & (lat <= c(north))


def in_any_box(lon: Column, lat: Column, boxes=INGEST_BOXES) -> Column:
    cond = F.lit(False)
    for b in boxes:
        cond = cond | F.coalesce(in_box(lon, lat, *b), F.lit(False))
    return cond


def is_unlocated(lon: Column, lat: Column) -> Column:
    """The (0, 0) sentinel; a single zero coordinate is a real place."""
    return F.coalesce((lon == 0) & (lat == 0), F.lit(False))
