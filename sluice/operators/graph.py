"""Merchant entities: components of the brand-name / company-id co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import connected_components


def pair_components(pairs: DataFrame, min_freq: int = 5, a: str = "name", b: str = "company_id") -> DataFrame:
    """Nodes on an edge with ``freq >= min_freq``, labelled by their component.

    Columns: node_type, node_value, entity_id (the smallest company id of the
    component, code-point order) and entity_size (nodes in the component).
    """
    # Nodes of kind ``b`` sort first, so the smallest node of a component is one of them.
    edges = pairs.where(F.col("freq") >= F.lit(min_freq)).select(
        F.struct(F.lit(1).alias("kind"), F.col(a).alias("v")).alias("n"),
        F.struct(F.lit(0).alias("kind"), F.col(b).alias("v")).alias("c"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "component").select(
        F.when(F.col("node.kind") == 0, F.lit(b)).otherwise(F.lit(a)).alias("node_type"),
        F.col("node.v").alias("node_value"), F.col("component.v").alias("entity_id"), "entity_size")
