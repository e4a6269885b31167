"""Reading the input tables, in batch or as a stream.

Each table is ``<name>.parquet`` inside a folder: one Parquet file, or a folder
of part files.  Streaming reads take the files that are there and pick up parts
that are added later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoevents import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def require_utc(spark: SparkSession) -> None:
    """The feed's times are UTC and days and hours are cut in UTC, so the session must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    require_utc(spark)
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Use every core on a table that arrives in fewer splits than there are cores.

    Parsing a line costs far more than moving it, so a small table stored as
    one or two row groups is dealt out round-robin first.  A large table
    already has more splits than cores and is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of raw text lines to be parsed, spread over the cores."""
    return spread(read_table(spark, base, name))


def stream_table(spark: SparkSession, base: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's files read as an unbounded stream with a fixed schema."""
    require_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a plain path for a folder; a pattern also matches a single file.
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw feed table: seq, received_at, value."""
    return read_lines_table(spark, base, "raw_posts")


def spread_stream(spark: SparkSession, base: str, name: str, stream: DataFrame) -> DataFrame:
    """Deal a stream's rows over the cores when its files split into fewer tasks than cores.

    Decided from the table's current files; a large source has enough splits
    per micro-batch and is left without a shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    if read_table(spark, base, name).rdd.getNumPartitions() < cores:
        return stream.repartition(cores)
    return stream


def raw_line_stream(spark: SparkSession, base: str) -> DataFrame:
    return spread_stream(spark, base, "raw_posts", stream_table(spark, base, "raw_posts", schemas.RAW_LINES))


def lines_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of captured file lines read as a stream (file_name, line_no, line)."""
    return spread_stream(spark, base, name, stream_table(spark, base, name, schemas.FILE_LINES))


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Unbounded text lines, one message each, from new files in a folder."""
    return spark.readStream.text(folder)
