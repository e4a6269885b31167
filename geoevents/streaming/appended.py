"""Tables that a stream extends batch by batch.

A batch writes only what it brings, to a folder named by its number, so its cost
doesn't grow with the table, and a batch that runs again after a stop changes
nothing.  What the rows mean together (the latest message per id, say) is worked
out on reading.  Compaction merges the batches so far, to keep reading cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoevents.session import exists, is_complete
from geoevents.streaming.snapshots import Publisher, newest

DRAIN = {"availableNow": True}


def claim(spark: SparkSession, table: str) -> None:
    """Let the stream that runs this batch own the table.

    Batches of another checkpoint have the same numbers and would be taken for
    replays, so they are an error.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not is_complete(spark, f"{table}/streams/{stream}"):
        if exists(spark, f"{table}/batches"):
            raise ValueError(f"{table} belongs to another checkpoint")
        spark.createDataFrame([(stream,)], "stream string").coalesce(1).write.mode("overwrite").json(f"{table}/streams/{stream}")


def append_batch(rows: DataFrame, table: str, batch_id: int, form: str = "parquet", **options: str) -> str:
    """Write a batch's rows unless an earlier run of the same batch already wrote them all; returns their folder."""
    folder = f"{table}/batches/batch={batch_id}"
    if not is_complete(rows.sparkSession, folder):
        rows.write.mode("overwrite").format(form).options(**options).save(folder)
    return folder


def appended_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows so far with their ``batch``: those merged last, and those of later batches."""
    rows = spark.read.parquet(f"{table}/batches")
    merged = newest(spark, f"{table}/merged")
    if merged is None:
        return rows
    through, folder = merged
    return spark.read.parquet(folder).unionByName(rows.where(F.col("batch") > through))


def compact(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Merge all batches so far; returns the number of the last one.

    ``merge`` takes the rows and returns fewer with the same columns and meaning.
    The folders of the merged batches are no longer read by anyone who opens the
    table from now on.
    """
    rows = appended_rows(spark, table)
    through = rows.agg(F.max("batch")).first()[0]
    merged = merge(rows.where(F.col("batch") <= through)).select(*rows.columns)
    Publisher(spark, f"{table}/merged").publish(through, merged.write.parquet)
    return through


def appending_sink(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, output_mode: str = "append",
                   prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append each batch of a stream, after ``prepare``, to a table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        claim(batch.sparkSession, table)
        append_batch(prepare(batch) if prepare else batch, table, batch_id)
    return (stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DRAIN)).start())
