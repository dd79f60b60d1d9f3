"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in component size, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcover.operators.merge import null_safe_join
from shelfcover.sources.storage import ScratchSpace, materialize


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its component's minimum node, `root`.

    Roots are omitted from the result, including nodes that only have self-loops.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    with ScratchSpace(edges_df.sparkSession) as scratch:
        graph_df = scratch.store(_simplify_graph(oriented_df))
        while not _is_star_forest(graph_df):
            graph_df = scratch.advance(
                graph_df, _simplify_graph(_small_star(_large_star(graph_df)))
            )
        return materialize(graph_df.toDF("node", "root"))


def _simplify_graph(graph_df: DataFrame) -> DataFrame:
    return graph_df.filter(col("high") != col("low")).distinct()


def _with_min_neighbour(graph_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `least`: the minimum smaller neighbour of the node in `endpoint_col`, or null if none."""
    min_neighbour_df = graph_df.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return null_safe_join(graph_df, min_neighbour_df, [endpoint_col], "left")


def _large_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = _with_min_neighbour(graph_df, "low")
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(graph_df, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )


def _is_star_forest(graph_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = graph_df.select(
        posexplode(array("high", "low")).alias("side", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return nodes_df.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
