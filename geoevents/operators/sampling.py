"""Sampling and previews that do not depend on file order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_n(df: DataFrame, n: int = 30, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash of the row.

    Ordering by the hash and then by the row's own values makes the choice a
    pure function of the table, n and seed.  The plan is a distributed top-n:
    each task keeps its n best rows before anything is gathered.
    """
    cols = columns or df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.orderBy(key, *[F.col(c).asc_nulls_last() for c in cols]).limit(n).select(*df.columns)


def preview(df: DataFrame, n: int = 5, *order: Column) -> DataFrame:
    """The first n rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)
