"""Connected components of a graph of document ids, computed by iterative joins over materialized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.skew import salted_join
from feedgate.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest reachable id. That root id itself gets no row.

    ``links`` has two id columns, in either order. Each iteration points a node and all its smaller neighbours at
    their minimum, and then at that node's own minimum neighbour (pointer jumping), so paths shrink geometrically.
    A node's adjacency list is never collected.
    """
    edges = links.toDF("one", "other").filter("one != other")
    edges = materialize(
        edges.select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("parent"),
        )
    )
    while True:
        parent_bounds = materialize(
            edges.groupBy("node").agg(
                F.min("parent").alias("low"), F.max("parent").alias("high")
            )
        )
        grandparents = parent_bounds.select(
            F.col("node").alias("low"), F.col("low").alias("lower")
        )
        pointers = salted_join(parent_bounds, grandparents, ["low"], ["node"], "left")
        if pointers.filter("low != high OR lower IS NOT NULL").isEmpty():
            return parent_bounds.select(
                F.col("node").alias("doc_id"), F.col("low").alias("component_id")
            )
        updated_edges = edges.join(pointers, "node").select(
            F.explode(F.array("node", "parent")).alias("node"),
            F.coalesce("lower", "low").alias("parent"),
        )
        edges = materialize(updated_edges.filter("node != parent").distinct())
