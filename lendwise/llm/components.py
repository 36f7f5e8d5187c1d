"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.storage import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to a smaller node.

    ``edges`` has two long columns, ``a`` and ``b``; ``component`` is the
    smallest node reachable.  A component's smallest node, like a node without
    edges, has no row.  Alternates two steps until only stars are left: every node
    hands its larger neighbours to its smallest one, then its smaller
    neighbours.  Each step is a grouped minimum and a join on the node, so a
    node with very many edges is combined before the shuffle and split in the
    join, and the number of steps grows with the logarithm of the longest path.
    """
    stars = settle(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "components",
    )
    while not _finished(stars):
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = settle(larger.distinct(), "components")
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        stars = settle(smaller.unionByName(least.withColumnRenamed("least", "component")).distinct(), "components")
    return stars


def _finished(stars: DataFrame) -> bool:
    """Whether every node has one component, which has none itself."""
    ends = stars.select(F.col("node").alias("end"), F.lit(1).alias("links"), F.lit(0).alias("centre")).unionByName(
        stars.select(F.col("component").alias("end"), F.lit(0).alias("links"), F.lit(1).alias("centre"))
    )
    return ends.groupBy("end").agg(F.sum("links").alias("links"), F.max("centre").alias("centre")).where("links + centre > 1").isEmpty()
