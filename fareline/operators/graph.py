"""Connected components of a graph that only Spark holds.

Each round links every node to the smallest node it knows, first through its
larger neighbours, then through its smaller ones, until nothing changes. The
number of rounds grows with the logarithm of the longest chain. Every round is
written to the shared checkpoint folder, so a lost executor costs one round at
most. Nodes with very many links are pre-aggregated, and their joins are split
by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import checkpoint_root


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.hash("node", "other").cast("long"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(node, other)``; a component is named by its smallest node.

    Links with a null end and links from a node to itself are ignored, repeated
    ones count once. Nodes without another link are not returned.
    """
    checkpoint_root(links.sparkSession)
    pairs = F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    links = links.where("node <> other").select(*pairs).distinct().checkpoint()
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("other", "node"))
        lowest = both.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("lowest"))
        lowest = lowest.select("of", F.least("of", "lowest").alias("lowest"))
        larger = both.where("other > node").join(lowest, F.col("node") == F.col("of")).select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        larger = larger.distinct()
        lowest = larger.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("lowest"))
        smaller = larger.join(lowest, F.col("node") == F.col("of")).select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        links = smaller.union(lowest.select("of", "lowest")).where("node <> other").distinct().checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    named = links.select("node", F.col("other").alias("component"))
    return named.union(links.select("other", "other")).distinct()
