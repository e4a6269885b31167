"""Written intermediate tables, and files in the cluster's shared folder."""

from __future__ import annotations

import io
from collections.abc import Callable
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from geoevents.session import remove_folder, run_folder

BROADCAST_ROWS = 4_000_000
# The tables written so far for the result that is being settled.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """The rows written as Parquet to the shared folder and read back.

    Cuts the lineage: an executor that is lost later costs no work done before.
    """
    folder = run_folder(df.sparkSession, purpose)
    if (steps := _steps.get()) is not None:
        steps.append(folder)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def settled(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The rows that make returns, written; the tables that it wrote on the way are removed, so only the result takes disk."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        rows = make()
    finally:
        _steps.reset(outer)
    result = written(rows, purpose)
    for folder in steps:
        remove_folder(result.sparkSession, folder)
    return result


def small_side(ids: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Narrow rows, written and marked for broadcast if they are few enough (64 MB or so), else left to a shuffled join."""
    return broadcast_if_few(written(ids, "ids"), most)


def broadcast_if_few(ids: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Narrow rows of a written table, marked for broadcast if there are few enough of them."""
    return F.broadcast(ids) if ids.count() <= most else ids


def output_file(path: str) -> io.BufferedWriter:
    """A new file in a folder that all executors share, by any address that pyarrow's file systems know."""
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return system.open_output_stream(local, compression=None)


def input_file(path: str):
    """An existing file of the shared folder, for reading at any position."""
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_file(local)


def as_uri(path: str) -> str:
    """file:/x and /x as file:///x; other addresses as they are."""
    local = path.removeprefix("file:")
    return "file:///" + local.lstrip("/") if local.startswith("/") else path


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of 4 MB instead of 64, unless it has a setting of its own.

    For every running task, both the JVM and the Python worker hold a batch.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, "4m")


def identified(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The key and the named columns only; rows without a key stand for nothing that a result could name, and go."""
    return rows.select(key, *columns).where(F.col(key).isNotNull())
