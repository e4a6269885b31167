"""Event categories: names and map marker styles by class code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class code -> (category name, marker icon, marker colour).  Code 0 means "no
# event"; it and any other code fall back to UNKNOWN.
CATEGORIES = {
    1: ("Entertainment", "theatre", "#00f"),
    2: ("Politics", "town-hall", "#f0f"),
    3: ("Technology", "telephone", "#ff0"),
    4: ("Traffic", "car", "#0ff"),
    5: ("Work", "suitcase", "#aa6"),
    6: ("Crime or Terrorism", "fire-station", "#f00"),
    7: ("Weather or Disaster", "wetland", "#b22"),
}
UNKNOWN = ("Unknown", "rocket", "#b0b")
MARKER_SIZE = "m"


def _lookup(code: Column, index: int) -> Column:
    expr = F.lit(UNKNOWN[index])
    for k in sorted(CATEGORIES, reverse=True):
        expr = F.when(code == F.lit(float(k)), F.lit(CATEGORIES[k][index])).otherwise(expr)
    return expr


def category_name(code: Column) -> Column:
    return _lookup(code, 0)


def category_style(code: Column) -> Column:
    """struct<icon, color, size> for the map marker of a class code."""
    return F.struct(_lookup(code, 1).alias("icon"), _lookup(code, 2).alias("color"),
                    F.lit(MARKER_SIZE).alias("size"))
