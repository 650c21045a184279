"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``-``b``.

    Links are rewired in rounds until every node hangs on the smallest one of its component: first each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do.  Rounds grow with the logarithm of the longest
    chain.  No neighbourhood is ever gathered in one row, and every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while True:
        ways = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        smallest = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
        upper = ways.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        lowest = upper.groupBy("high").agg(F.min("low").alias("lowest"))
        lower = upper.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        edges = lower.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
