"""Tables partitioned by day whose days are rewritten whole.

Each rewrite adds its rows in a folder of its own and then records which days it
covers, also days for which it has no rows.  Readers take each day from the
rewrite that covered it last, so a rewrite shows all at once, a rerun leaves one
copy, and a day that lost its last row is empty.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType


def replace_days(rows: DataFrame, days: DataFrame, out: str) -> None:
    """Make ``rows`` the whole content of all ``days``; both have a column ``day``, which may be null."""
    run = uuid.uuid4().hex
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out}/rows/run={run}")
    (days.select("day").distinct().select("day", F.lit(run).alias("run"), F.lit(time.time()).alias("written"))
     .write.mode("append").parquet(f"{out}/days"))


def read_days(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The current rows of all days, with their ``day``; ``schema`` describes the other columns."""
    last = (spark.read.parquet(f"{out}/days").groupBy("day").agg(F.max_by("run", "written").alias("run"))
            .withColumnRenamed("day", "_day").withColumnRenamed("run", "_run"))
    stored = StructType([*schema.fields, StructField("run", StringType()), StructField("day", DateType())])
    rows = spark.read.schema(stored).parquet(f"{out}/rows")
    return rows.join(last, (F.col("run") == F.col("_run")) & F.col("day").eqNullSafe(F.col("_day"))).drop("run", "_run", "_day")
