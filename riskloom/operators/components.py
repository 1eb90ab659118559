"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node with a link to another; a root is its component's smallest node.

    ``links`` has two columns of ids in any order; links of a node to itself are left out.
    Each round hangs a node's larger neighbours below its smallest one, then does the same
    among the smaller neighbours, until only stars remain. The number of rounds grows with
    the logarithm of the longest path. Rounds end in a checkpoint.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        hung = both.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        edges = (hung.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(lowest.toDF("high", "low")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.toDF("node", "root").union(edges.select("low", "low").distinct())
