"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.common import cut_lineage


def _tied_to_roots(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a node that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.filter("up + down > 1 and up > 0").isEmpty()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's id is its smallest node.

    Each pass ties every node's larger neighbours, then its smaller ones, to the
    smallest node it knows of (large-star and small-star steps), until each
    component is one star.  Chains shorten by half or more, and the table never
    holds more links than at the start.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    # Each step reads its links several times, so they are written first.
    links = cut_lineage(spark, links)
    while not _tied_to_roots(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = cut_lineage(spark, both.filter("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(least, "a")
        links = cut_lineage(spark, tied.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
