"""The most frequent items of each group, from summaries of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_heavy_hitters(df: DataFrame, group_col: str, item_col: str, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Items with a share of ``support`` of their group's rows, with their estimated ``count``.

    All of these appear, none with a share below ``support - 2 * error`` does, and
    counts are off by ``error`` of the group's rows at most.
    """
    # A summary of m slots is off by 3.5 / m of what it has seen.
    most, slots = math.ceil(1 / (support - 2 * error)), math.ceil(3.5 / error)
    groups = df.groupBy(group_col).agg(F.count("*").alias("_all"), F.expr(f"approx_top_k({item_col}, {most}, {slots})").alias("_top"))
    return (groups.select(group_col, "_all", F.inline("_top")).where(F.col("count") >= (support - error) * F.col("_all"))
            .select(group_col, F.col("item").alias(item_col), "count"))
