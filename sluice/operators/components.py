"""Connected components of a graph given as a table of edges.

Alternates two steps until the edges stop changing: every node links its
larger neighbours to the smallest node it knows, then its smaller ones. Paths
shorten geometrically, so the number of rounds grows with the logarithm of the
longest path. Each step is a partial aggregate and a join on the node;
adaptive execution splits the node of a very large component over several
tasks. The driver reads one count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sluice.workspace import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (its first two columns, of one sortable
    type) with the smallest node it can reach.

    Returns (node, component). Edges with a NULL end are left out; loops and
    repeated edges change nothing; no edges give no rows.
    """
    a, b = edges.columns[:2]
    # Edges may be costly to find, so they are read once.
    found = staged(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "component_edges")
    pairs = found.where("node <> low")
    before = _checksum(pairs)
    while True:
        pairs = staged(_link_smaller(_link_larger(pairs)), "component_edges")
        now = _checksum(pairs)
        if now == before:
            break
        before = now
    labels = pairs.select("node", F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))
    alone = found.where("node = low").select("node", F.col("low").alias("component"))
    return labels.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _checksum(pairs: DataFrame) -> Row:
    return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()


def _link_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    # A node's smaller neighbours only matter through their minimum.
    least = pairs.groupBy("node").agg(F.min("low").alias("least"))
    joined = pairs.join(least.withColumnRenamed("node", "low"), "low", "left")
    return joined.select("node", F.coalesce("least", "low").alias("low")).unionByName(
        least.select("node", F.col("least").alias("low"))).distinct()


def _link_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("low").alias("least"))
    joined = pairs.join(least, "node")
    return joined.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
        joined.select("node", F.col("least").alias("low"))).where("node <> low").distinct()
