"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    In each round every node joins its smallest neighbour, if that is smaller
    than itself, and the links are redrawn between the joined nodes; this ends
    when no link is left.
    """
    links = links.where("a <> b").select("a", "b")
    found = materialize(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")), "components")
    links = materialize(links, "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        redrawn = links.join(parents, "a").select(F.col("parent").alias("pa"), "b")
        redrawn = redrawn.join(parents.withColumnRenamed("a", "b"), "b").select(F.col("pa").alias("a"), F.col("parent").alias("b"))
        links = materialize(redrawn.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        joined = found.join(parents.withColumnRenamed("a", "component"), "component", "left")
        found = materialize(joined.select("node", F.coalesce("parent", "component").alias("component")), "components")
    return found
