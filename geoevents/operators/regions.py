"""Assigning points to named region boxes.

A box (west, south, east, north) holds a point when west <= lon <= east and
south <= lat <= north, edges included; inverted boxes hold nothing.  Overlapping
boxes each get a row.

The join is an equi-join on a grid of one-degree cells: each box lists the
cells it touches, each point has exactly one cell, and the box test runs on the
matched pairs only.  The cell list is broadcast when its size is checked to be
small (the usual case: a handful of named boxes); beyond the bound both sides
shuffle on the cell, and AQE splits a cell that holds a hot place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.geo import in_box

BROADCAST_MAX_CELLS = 200_000


def region_cells(regions: DataFrame, region_col: str = "region") -> DataFrame:
    """Each non-empty box with every one-degree cell it touches."""
    boxes = (regions.where((F.col("west") <= F.col("east")) & (F.col("south") <= F.col("north")))
             .select(F.col("name").alias(region_col), "west", "south", "east", "north"))
    return (boxes
            .withColumn("_cx", F.explode(F.sequence(F.floor("west"), F.floor("east"))))
            .withColumn("_cy", F.explode(F.sequence(F.floor("south"), F.floor("north")))))


def assign_regions(points: DataFrame, regions: DataFrame, lon: str = "lon", lat: str = "lat",
                   region_col: str = "region", max_broadcast: int = BROADCAST_MAX_CELLS) -> DataFrame:
    """One row per (point row, containing region); points in no region give no row."""
    cells = region_cells(regions, region_col)
    if cells.count() <= max_broadcast:
        cells = F.broadcast(cells)
    keyed = points.withColumn("_cx", F.floor(F.col(lon))).withColumn("_cy", F.floor(F.col(lat)))
    joined = keyed.join(cells, ["_cx", "_cy"], "inner").where(
        in_box(F.col(lon), F.col(lat), F.col("west"), F.col("south"), F.col("east"), F.col("north")))
    return joined.drop("_cx", "_cy", "west", "south", "east", "north")
