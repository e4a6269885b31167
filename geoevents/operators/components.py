"""Connected components of links, by Spark jobs whose rows never exceed the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.session import run_folder


def _written(df: DataFrame) -> DataFrame:
    """The rows by way of the shared folder, so that rounds don't repeat the work before them."""
    folder = run_folder(df.sparkSession, "components")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the neighbours (``other``) of each ``node`` to the smallest of them and the node."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    return links.join(smallest, "node").select("node", "other", "least")


def smallest_of_component(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots: the smallest node that links lead to.

    Rounds link larger neighbours, then smaller ones, to the smallest one known,
    until every node hangs on its root; their number grows with the logarithm of
    the largest component.
    """
    links = _written(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct())
    while True:
        both = links.selectExpr("high AS node", "low AS other").unionByName(links.selectExpr("low AS node", "high AS other"))
        larger = _to_smallest(both).where("other > node").selectExpr("other AS node", "least AS other").distinct()
        smaller = _to_smallest(larger)
        found = _written(smaller.selectExpr("other AS high", "least AS low").unionByName(smaller.selectExpr("node AS high", "least AS low"))
                         .where("high != low").distinct())
        same = found.count() == links.count() and found.join(links, ["high", "low"], "left_anti").isEmpty()
        if same:
            return found.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links = found
