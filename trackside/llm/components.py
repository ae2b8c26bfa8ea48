"""Connected components of a graph given as links, by alternating star contraction.

Each pass hangs every node on the smallest node it can see, first among its
larger neighbours and then among its smaller ones, until each component is one
star around its smallest node.  The passes needed grow with the logarithm of the
longest chain, and no task holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on the smallest node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of them; a > b in `links`."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(smallest, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For each node with a link to another (columns a and b): node, root (the component's smallest node)."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state = None
    while True:
        links = saved(links, "component-links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links = _small_star(_large_star(links))
