"""Connected components on DataFrames, using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a path of length n converges in about log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup_join
from ordertide.scratch import release, releasing, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (minimum reachable node) for two-column edges.

    The minimum node of a component is its representative and is omitted from the output. Edge
    direction, duplicates, self-loops and edges with a null endpoint are ignored. High-degree nodes
    are only aggregated or looked up, so their edges are never shuffled to a single task.
    """
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    links = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    links = materialize_as_parquet(
        links.distinct().withColumn("moved", F.lit(True)), "links"
    )
    while not links.filter("moved").isEmpty():
        with releasing() as retain:
            previous_links, links = links, materialize_as_parquet(
                _small_star(_large_star(links)), "links"
            )
            retain(links)
        release(previous_links)
    return links.select("node", F.col("parent").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return lookup_join(links, grandparents, ["parent"], "left").select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    is_non_min_parent = F.col("parent") != F.col("least")
    updated_links = lookup_join(links, _min_parents(links), ["node"]).select(
        F.when(is_non_min_parent, F.col("parent"))
        .otherwise(F.col("node"))
        .alias("node"),
        F.col("least").alias("parent"),
        (F.col("moved") | is_non_min_parent).alias("moved"),
    )
    return updated_links.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))
