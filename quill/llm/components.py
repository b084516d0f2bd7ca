"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached from it.

    ``links`` has the columns ``a`` and ``b``.  Nodes that occur in no link aren't
    returned.  Links are rewired in turns until every node points at its
    component's smallest one: each node links its larger neighbours to its
    smallest neighbour, then its smaller ones.  That takes a number of turns that
    grows with the logarithm of the graph's diameter.  Smallest neighbours are
    pre-aggregated, so a node with very many links costs no more than others, and
    every turn is written to the checkpoint folder.
    """
    links = _down(links.where("a != b")).checkpoint()
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _down(larger)
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _down(smaller.unionByName(least.withColumnRenamed("m", "b"))).checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return links.where("a != b").select(*ends).distinct()


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
