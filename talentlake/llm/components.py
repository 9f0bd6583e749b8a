"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import Window


def _store(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links, cut from what made them, and a summary that is equal for equal sets of links."""
    summary = Observation()
    hashes = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    stored = links.distinct().observe(summary, F.count("*").alias("links"), hashes.alias("hashes")).checkpoint()
    return stored, summary.get


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, `node` and `component`, the smallest node that links lead to.

    `links` has the columns `a` and `b`. In turn, every node passes its larger, then its
    smaller neighbours on to the smallest node it knows, until all nodes of a component
    point at one. The links never become more, and few turns suffice.
    """
    links, now = _store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    # The neighbours of a node pass by in order, so a node with very many needs no more memory.
    least = F.first("b").over(Window.partitionBy("a").orderBy("b"))
    before = None
    while before != now:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        larger = both.withColumn("least", F.least("a", least)).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        # A node's link to its smallest neighbour stays, and its others go over to that neighbour.
        smaller = larger.select(F.when(F.col("b") == least, F.col("a")).otherwise(F.col("b")).alias("a"), least.alias("b"))
        before = now
        links, now = _store(smaller)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
