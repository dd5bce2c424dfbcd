"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of the edges; equal when nothing moved."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node that has a link, with its least reachable node.

    ``edges`` has two columns of one orderable type. Direction, repeats and
    self-links do not matter. Alternating star contraction: every node hands
    its larger neighbours, then its smaller ones, to the least node it knows.
    The number of passes grows with the logarithm of the component size, each
    pass is a few aggregates and joins on the node, and no neighbour list is
    ever gathered in one row.
    """
    a, b = edges.columns
    pairs = edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    pairs = cut_lineage(pairs)
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("near")).select(
            "node", F.least("node", "near").alias("root"))
        larger = (both.join(least, "node").filter(F.col("near") > F.col("node"))
                  .select(F.col("near").alias("node"), F.col("root").alias("near")).distinct())
        least = larger.groupBy("node").agg(F.min("near").alias("root"))
        smaller = (larger.join(least, "node").filter(F.col("near") != F.col("root"))
                   .select(F.col("near").alias("node"), F.col("root").alias("near")))
        pairs = cut_lineage(smaller.unionByName(least.withColumnRenamed("root", "near")).distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return pairs.select("node", F.col("near").alias("component")).unionByName(roots)
