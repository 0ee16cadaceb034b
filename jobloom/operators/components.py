"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: id, component.

    ``links`` has the columns ``a`` and ``b``.  Links are rewritten until all point to the smallest id
    of their component: every id's larger neighbours move to its smallest one, then its smaller
    neighbours do.  Both steps keep the components and never add links, and the number of rounds
    grows with the logarithm of the longest path.
    """
    links = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if links.isEmpty():
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        after = materialize(moved.select("link.*").filter("a != b").distinct())
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = after


def branching(links: DataFrame) -> DataFrame:
    """Of links from one kind of node to another, those that share an end; any other is a component by itself."""
    links = links.distinct()
    busy = [links.groupBy(end).agg((F.count(F.lit(1)) > 1).alias(f"_{end}")) for end in ("a", "b")]
    return links.join(busy[0], "a").join(busy[1], "b").where("_a OR _b").select("a", "b")
