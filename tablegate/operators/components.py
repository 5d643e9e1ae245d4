"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.operators.joins import lookup
from tablegate.runtime.workspace import materialize, materialize_counting


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest id connected to it."""
    pairs_df = edge_list_df.toDF("a", "b").where("a <> b")
    edges = materialize(
        pairs_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    steps = [_large_star, _small_star]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        updated_df, changed_count = materialize_counting(
            steps[0](edges), F.col("moved")
        )
        edges = updated_df.drop("moved")
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
        steps.reverse()
    roots_df = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").union(roots_df)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = lookup(edges, _min_neighbours(edges), ["low"], ["node"])
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to that node's minimum neighbour."""
    joined_df = lookup(edges, _min_neighbours(edges), ["high"], ["node"])
    updated_df = joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )
    return updated_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
