"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``edges`` (``a``, ``b``).

    Alternating stars: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Edges never grow in number, a component of any shape becomes a star
    around its smallest node after few rounds, and only two sums per round reach the driver.
    """
    pair = lambda high, low: (F.greatest(high, low).alias("a"), F.least(high, low).alias("b"))
    edges = edges.where("a != b").select(*pair("a", "b")).distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of each node go to the smallest node around it.
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours do the same.
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        tight = (wide.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", "m")).distinct())
        edges = tight.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
