"""From raw feed messages to located posts.

All steps are narrow projections and filters, so ingest never shuffles and
runs unchanged on a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions import geo
from geoevents.functions.messages import decode_messages, has_post_keys, is_single_object, wrapped_variant

POST_COLUMNS = ["id", "time", "latitude", "longitude", "text"]


def accepted_posts(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are exactly one JSON object with all post keys, decoded.

    Keeps every input column and adds the decoded fields; no language or
    region filter is applied.
    """
    return decode_messages(raw, value_col).where(F.col("is_post"))


def drop_malformed_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep lines that are exactly one JSON object."""
    value = F.col(value_col)
    return (df.select("*", F.explode(F.array(wrapped_variant(value))).alias("_v"))
              .where(is_single_object(value, F.col("_v"))).drop("_v"))


def drop_non_posts(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep JSON objects carrying every post key (coordinates and place may be null)."""
    value = F.col(value_col)
    return (df.select("*", F.explode(F.array(wrapped_variant(value))).alias("_v"))
              .where(is_single_object(value, F.col("_v")) & has_post_keys(value)).drop("_v"))


def filter_language(df: DataFrame, languages=("en",)) -> DataFrame:
    return df.where(F.col("lang").isin(*languages))


def filter_regions(df: DataFrame, boxes=geo.INGEST_BOXES) -> DataFrame:
    """Keep posts whose double-precision point lies in any box, edges included."""
    return df.where(geo.in_any_box(F.col("lon"), F.col("lat"), boxes))


def drop_unlocated(df: DataFrame) -> DataFrame:
    return df.where(~geo.is_unlocated(F.col("lon"), F.col("lat")))


def flatten_post(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select(*(extra or []), *POST_COLUMNS)


def ingest_posts(raw: DataFrame, languages=("en",), boxes=geo.INGEST_BOXES,
                 extra: list[str] | None = None) -> DataFrame:
    """Raw messages to clean posts in the given languages and boxes."""
    return flatten_post(filter_regions(filter_language(accepted_posts(raw), languages), boxes), extra)


def located_posts(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Raw messages to posts of any language and place, without the (0, 0) sentinel."""
    return flatten_post(drop_unlocated(accepted_posts(raw)), extra)


def ingest_reason(raw: DataFrame, value_col: str = "value", boxes=geo.INGEST_BOXES) -> DataFrame:
    """The first reason that applies to each line: malformed, not_post, ... kept."""
    d = decode_messages(raw, value_col)
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
               .when(~F.col("is_post"), F.lit("not_post"))
               .when(~F.coalesce(F.col("lang") == "en", F.lit(False)), F.lit("not_english"))
               .when(geo.is_unlocated(F.col("lon"), F.col("lat")), F.lit("unlocated"))
               .when(~geo.in_any_box(F.col("lon"), F.col("lat"), boxes), F.lit("outside_regions"))
               .otherwise(F.lit("kept")))
    return d.withColumn("reason", reason)


def line_outcomes(raw: DataFrame, languages=("en",), boxes=geo.INGEST_BOXES) -> DataFrame:
    """What becomes of each feed line (seq, received_at, value).

    outcome is 'quarantined' for a line that is no post, with its ``reason`` and
    the line itself; 'kept' for a post in a chosen language and box, with its
    columns; and 'filtered' for any other post.
    """
    keys = F.col("msg_keys")
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
               .when(F.array_contains(keys, "limit"), F.lit("limit_notice"))
               .when(F.array_contains(keys, "delete"), F.lit("delete_notice"))
               .otherwise(F.lit("missing_key")))
    lon, lat = F.col("lon"), F.col("lat")
    chosen = (F.coalesce(F.col("lang").isin(*languages), F.lit(False)) & geo.in_any_box(lon, lat, boxes)
              & ~geo.is_unlocated(lon, lat))
    outcome = F.when(~F.col("is_post"), "quarantined").when(chosen, "kept").otherwise("filtered")
    quarantined, kept = F.col("outcome") == "quarantined", F.col("outcome") == "kept"
    return decode_messages(raw).withColumn("outcome", outcome).select(
        "seq", "outcome", F.when(quarantined, reason).alias("reason"), F.when(quarantined, F.col("received_at")).alias("received_at"),
        F.when(quarantined, F.col("value")).alias("value"), *[F.when(kept, F.col(c)).alias(c) for c in POST_COLUMNS])
