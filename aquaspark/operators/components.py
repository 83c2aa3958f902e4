"""Connected components of a large graph by alternating star steps.

The large-star step hangs every node's larger neighbours on its smallest one; the small-star step does
the same with its smaller neighbours. After about log(n) rounds, whatever the length of a chain, every
node hangs on the smallest node of its component. A node with many links is handled by partial
aggregation and joins whose skewed partitions Spark splits, never by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.operators.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a, b``.

    Links hold in both directions. A link of a node with itself, or with null, counts for nothing.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(links.where("a != b").select(larger, smaller).distinct())
    before = None
    while True:
        # The sum is of hashes cut to 32 bits: it cannot overflow.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        edges = cut_lineage(
            hung.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct())
