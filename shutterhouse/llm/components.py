"""Assign rows to connected components from an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.operators.graph import connected_components
from shutterhouse.operators.skew import prepare_skew_join_lookup


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`: the minimum `id` reachable via edges (`a`, `b`), or the row's own."""
    roots = connected_components(edges)
    min_ids = roots.groupBy("root").agg(F.min("vertex").alias("component_id"))
    labels = roots.join(prepare_skew_join_lookup(min_ids, "root"), "root").selectExpr(
        "vertex AS id", "component_id"
    )
    return df.join(labels, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
