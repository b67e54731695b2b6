"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnscale.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of the component of every linked node: columns node and root.

    ``links`` has two columns of one orderable type. Each round points all neighbours of a node at the least
    node around it, first those above it and then those below. The number of rounds grows with the logarithm
    of a component's diameter. Neighbours are never gathered in one place: only their minimum is.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = cut_lineage(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                            .union(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        state = now
