"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import join_hot_keys
from farelens.runtime import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to, ``component``.

    ``links`` has two columns of nodes. Each round moves every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, which leaves
    one star per component after a few rounds. No neighbour list is ever
    gathered, so a node may have any number of links. Nodes without a link to
    another node do not appear.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    before = None
    while True:
        stars = cut_lineage(stars)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.withColumnRenamed("to", "component")
        before = now
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = join_hot_keys(both, least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        moved = join_hot_keys(larger, least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = moved.union(least.withColumnRenamed("least", "to")).distinct()
