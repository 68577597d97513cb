"""Connected components of a graph of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.staging import Staging


def connected_components(staging: Staging, links: DataFrame) -> DataFrame:
    """Return `doc_id, component_id` for each id that is connected to a smaller id by `links`.

    `links` has `doc_id` and `other_id`. In each iteration a node's parent is its smallest neighbour.
    Its edge to the parent is redirected to the grandparent, and its other edges to the parents of
    their endpoints (Liu and Tarjan, 2019). Path lengths halve until every component is a star. No
    task collects a node's neighbours: minima are partially aggregated before the shuffle, and
    Spark can split skewed partitions in both joins.
    """
    edges = staging.table(
        _build_edges(links, F.col("doc_id"), F.col("other_id"), F.lit(True))
    )
    while not edges.where("moved").isEmpty():
        parents = staging.table(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        moved = ~is_parent_edge | F.col("low_parent").isNotNull()
        edges = staging.table(
            _build_edges(joined, new_src, F.coalesce("low_parent", "low"), moved)
        )
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def _build_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.where(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
