"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import broadcast_if_few, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each turn links all larger neighbours of a node, then all smaller ones, to its
    smallest neighbour, until every node is linked to its component alone. The
    number of turns grows with the logarithm of the longest path. The smallest
    neighbours are stored before they are joined, so that Spark can split the links
    of a node with very many.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        least = broadcast_if_few(stored(least, "smallest-neighbours"))
        larger = stored(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .filter("a > b").distinct(), "links")
        least = broadcast_if_few(stored(larger.groupBy("a").agg(F.min("b").alias("m")), "smallest-neighbours"))
        linked = larger.join(least, "a")
        links = stored(
            linked.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct(),
            "links",
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
