"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links(a, b)``.

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger ones and then the others, until every node hangs on the smallest
    member of its component.  The number of rounds grows with the logarithm of
    the longest path.  Minima are aggregated before the shuffle and written before
    they are joined back, so that Spark can split the join at a node with very many links.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = stored(both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("least")), "least-neighbours")
        larger = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("least").alias("u"))
        larger = stored(larger.where("v <> u").distinct(), "larger-neighbours")
        least = stored(larger.groupBy("v").agg(F.min("u").alias("least")), "least-neighbours")
        smaller = larger.join(least, "v").where("u <> least").select(F.col("u").alias("v"), F.col("least").alias("u"))
        edges = stored(smaller.union(least.select("v", F.col("least").alias("u"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
            )
        before = state
