"""Keyed tables: latest row per key, upserts with deletes, first copy per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.messages import decode_messages

POST_TABLE_COLUMNS = ["id", "last_seq", "time", "latitude", "longitude", "text", "lang"]


def latest_by(df: DataFrame, keys: list[str], order_col: str, cols: list[str],
              copies: str | None = None, smallest: bool = False) -> DataFrame:
    """One row per key carrying ``cols`` of the row with the largest (or smallest) ``order_col``.

    A single hash aggregation with map-side partial results, so a key with
    many copies is reduced before the shuffle.
    """
    pick = F.min_by if smallest else F.max_by
    packed = F.struct(*[F.col(c) for c in [order_col] + [c for c in cols if c != order_col]])
    aggs = [pick(packed, F.col(order_col)).alias("_row")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols], *([copies] if copies else []))


def post_changes(raw: DataFrame) -> DataFrame:
    """Feed lines that change the posts table: posts (kind 'post') and delete notices (kind 'delete').

    Columns: id, seq, kind, time, latitude, longitude, lon, lat, text, lang.
    """
    decoded = decode_messages(raw)
    is_post = F.col("is_post") & F.col("id").isNotNull()
    kind = F.when(is_post, "post").when(F.col("is_object") & F.col("deleted_id").isNotNull(), "delete")
    values = ["time", "latitude", "longitude", "lon", "lat", "text", "lang"]
    return (decoded.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(F.when(F.col("kind") == "post", F.col("id")).otherwise(F.col("deleted_id")).alias("id"), "seq", "kind",
                    *[F.when(F.col("kind") == "post", F.col(c)).alias(c) for c in values]))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the largest seq of each id, whatever its kind."""
    return latest_by(changes, ["id"], "seq", [c for c in changes.columns if c != "id"])


def current_posts(changes: DataFrame) -> DataFrame:
    """The posts table that the changes amount to: ids whose latest message is a delete notice are gone."""
    return (latest_changes(changes).where(F.col("kind") == "post")
            .withColumnRenamed("seq", "last_seq").select(*POST_TABLE_COLUMNS))
