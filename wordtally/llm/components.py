"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and ``component``.  Each round
    links the neighbours of every node to the smallest one among them, first the larger
    neighbours, then the smaller, until all links point at their component's smallest node.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = stored(ordered.distinct(), "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        spread = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        joined = spread.join(least, "a")
        lifted = joined.select("b", "least").where("b <> least").toDF("a", "b")
        links = stored(lifted.union(least.select("a", "least").toDF("a", "b")).distinct(), "links")
        found = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(38, 0)))")).first()
        if found == state:
            break
        state = found
    component = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return component.union(links.select(F.col("b"), F.col("b"))).distinct()
