"""Tables that are replaced whole while others read them.

Each snapshot gets a folder of its own and is announced by one small file once
it is complete, so readers never meet half a snapshot, and those that opened an
older one keep its files.  A snapshot is deleted some time after it was replaced.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from geoevents.session import remove_folder

KEEP_SECONDS = 600.0
ANNOUNCED = "batch bigint, folder string, published double"


class Publisher:
    """Publishes snapshots under ``out`` and deletes its own ones ``keep_seconds`` after they were replaced.

    Snapshots of earlier runs stay: only this run's folders are ever deleted.
    """

    def __init__(self, spark: SparkSession, out: str, keep_seconds: float = KEEP_SECONDS,
                 now: Callable[[], float] = time.time) -> None:
        self.spark, self.out, self.keep_seconds, self.now = spark, out, keep_seconds, now
        self.current: str | None = None
        self.replaced: list[tuple[float, str]] = []

    def publish(self, batch_id: int, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a new folder, then announce it under the batch's number.

        A batch that runs again publishes a new folder, which replaces its first one.
        """
        name = f"batch-{batch_id}-{uuid.uuid4().hex}"
        write(f"{self.out}/snapshots/{name}")
        published = float(self.now())
        (self.spark.createDataFrame([(batch_id, name, published)], ANNOUNCED).coalesce(1)
         .write.json(f"{self.out}/published/{name}"))
        if self.current:
            self.replaced.append((published, self.current))
        self.current = name
        while self.replaced and published - self.replaced[0][0] >= self.keep_seconds:
            old = self.replaced.pop(0)[1]
            remove_folder(self.spark, f"{self.out}/published/{old}")
            remove_folder(self.spark, f"{self.out}/snapshots/{old}")


def newest(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """Batch number and folder of the snapshot published last, or None."""
    try:
        announced = (spark.read.schema(ANNOUNCED).option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
                     .json(f"{out}/published"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = announced.orderBy("published", "batch", ascending=False).first()
    return (last["batch"], f"{out}/snapshots/{last['folder']}") if last else None


def current_folder(spark: SparkSession, out: str) -> str:
    """The folder of the snapshot published last."""
    found = newest(spark, out)
    if found is None:
        raise FileNotFoundError(f"nothing published under {out}")
    return found[1]


def publish_rows(publisher: Publisher, rows: DataFrame, batch_id: int) -> None:
    publisher.publish(batch_id, rows.write.parquet)


def current_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the snapshot published last."""
    return spark.read.parquet(current_folder(spark, out))
