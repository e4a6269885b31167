"""Decoding raw feed messages.

A feed line is accepted only when it is exactly one JSON object.  Spark's
lenient ``from_json`` would turn broken lines into rows of nulls, so we parse
the line wrapped in brackets with ``try_parse_json`` (strict, and the brackets
make trailing junk an error) and read fields from the resulting variant.
Variant keeps 64-bit ids exact, and ``schema_of_variant`` tells integers from
decimals and strings where a field must be an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions import text as T
from geoevents.functions.geo import resolve_point

# Keys a message must carry to be a post; coordinates and place may be null.
POST_KEYS = ["id", "created_at", "text", "coordinates", "place"]

# The feed's timestamp form, e.g. "Wed Nov 15 12:00:00 +0000 2017".  Spark's
# parser does not accept day names, so the weekday is checked by pattern and
# the rest parsed with the offset as a literal.
WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
CREATED_AT_REST = "MMM dd HH:mm:ss '+0000' yyyy"


END_MARK = "~end~"


def wrapped_variant(value: Column) -> Column:
    """The line and an end mark parsed as a JSON array, or null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))


def field(v: Column, path: str, type_: str) -> Column:
    """Field of the message held in ``v`` (see :func:`wrapped_variant`)."""
    return F.try_variant_get(v, f"$[0]{path}", type_)


def is_present(v: Column, path: str) -> Column:
    """True when the key exists and is not JSON null."""
    raw = field(v, path, "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def integer_field(v: Column, path: str) -> Column:
    """A JSON integer as bigint; null when absent or of another JSON type."""
    raw = field(v, path, "variant")
    return F.when(F.schema_of_variant(raw) == "BIGINT", F.try_variant_get(raw, "$", "bigint"))


def is_single_object(value: Column, v: Column) -> Column:
    """The line is exactly one JSON object (and nothing after it).

    ``v`` (the strict parse of the bracket-wrapped line) proves the line is
    valid JSON; the end mark as second element means it holds one value with
    nothing after it; and its top-level keys exist only for an object.
    """
    return F.coalesce(
        v.isNotNull()
        & (F.try_variant_get(v, "$[1]", "string") == END_MARK)
        & F.json_object_keys(value).isNotNull(),
        F.lit(False),
    )


def message_keys(value: Column) -> Column:
    """Top-level keys of a JSON object line."""
    return F.json_object_keys(value)


def has_post_keys(value: Column) -> Column:
    return F.coalesce(
        F.size(F.array_except(F.array(*[F.lit(k) for k in POST_KEYS]), message_keys(value))) == 0,
        F.lit(False),
    )


def parse_created_at(raw: Column) -> Column:
    """Feed timestamp text to a UTC timestamp; null when it does not parse."""
    return F.when(raw.rlike(WEEKDAY_PREFIX),
                  F.try_to_timestamp(F.substring(raw, 5, 1 << 20), F.lit(CREATED_AT_REST)))


def decode_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded fields of each feed line as top-level columns.

    Added: ``is_object``, ``is_post``, ``msg_keys``, ``id``, ``created_at``,
    ``time``, ``text`` (HTML-decoded and flattened), ``lang``, ``user_id``,
    ``screen_name``, ``place_id``, ``place_full_name``, ``retweet_count``,
    ``deleted_id`` (of a delete notice),
    ``point_source`` ('point', 'place' or 'none'), ``lon``/``lat`` (double) and
    ``longitude``/``latitude`` (float).  Unused columns are pruned by the
    optimizer, so callers pay only for what they select.
    """
    value = F.col(value_col)
    # Exploding a one-element array is a barrier the optimizer does not push
    # filters through, so each line is parsed once, not once per use of a field.
    staged = df.select("*", F.explode(F.array(wrapped_variant(value))).alias("_v"))
    v = F.col("_v")
    # The point's inputs are read from the variant once each; the point itself
    # sits behind a second barrier so filters on it do not repeat the work.
    staged = staged.select(
        "*", is_present(v, ".coordinates").alias("_has_point"),
        field(v, ".coordinates.coordinates", "array<double>").alias("_point_xy"),
        field(v, ".place.bounding_box.coordinates[0]", "array<array<double>>").alias("_ring"))
    point = resolve_point(F.col("_has_point"), F.col("_point_xy"), F.col("_ring"))
    staged = (staged.select("*", F.explode(F.array(point)).alias("_point"))
              .drop("_has_point", "_point_xy", "_ring"))
    out = (staged
           .withColumn("is_object", is_single_object(value, v))
           .withColumn("msg_keys", F.when(F.col("is_object"), message_keys(value)))
           .withColumn("is_post", F.col("is_object") & has_post_keys(value))
           .withColumn("id", field(v, ".id", "bigint"))
           .withColumn("created_at", field(v, ".created_at", "string"))
           .withColumn("time", parse_created_at(F.col("created_at")))
           .withColumn("text", T.flatten_newlines(T.html_unescape(field(v, ".text", "string"))))
           .withColumn("lang", field(v, ".lang", "string"))
           .withColumn("user_id", field(v, ".user.id", "bigint"))
           .withColumn("screen_name", field(v, ".user.screen_name", "string"))
           .withColumn("place_id", field(v, ".place.id", "string"))
           .withColumn("place_full_name", field(v, ".place.full_name", "string"))
           .withColumn("retweet_count", integer_field(v, ".retweet_count"))
           .withColumn("deleted_id", field(v, ".delete.status.id", "bigint"))
           .withColumn("point_source", F.col("_point.source"))
           .withColumn("lon", F.col("_point.lon"))
           .withColumn("lat", F.col("_point.lat"))
           .withColumn("longitude", F.col("lon").cast("float"))
           .withColumn("latitude", F.col("lat").cast("float"))
           .drop("_point"))
    return out.drop("_v")


def limit_track(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Limit notices: single objects with an object under ``limit``; adds ``track``."""
    value = F.col(value_col)
    v = wrapped_variant(value)
    return (df.withColumn("_v", v)
              .where(is_single_object(value, F.col("_v"))
                     & field(F.col("_v"), ".limit", "map<string,variant>").isNotNull())
              .withColumn("track", integer_field(F.col("_v"), ".limit.track"))
              .drop("_v"))


def notice_kind(value: Column) -> Column:
    """'limit_notice', 'delete_notice' or null for an object line."""
    keys = message_keys(value)
    return (F.when(F.array_contains(keys, "limit"), F.lit("limit_notice"))
             .when(F.array_contains(keys, "delete"), F.lit("delete_notice")))
