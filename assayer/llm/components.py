"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import materialize, release


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its component. Root nodes are omitted.

    No step collects a node's neighbours: minima are partially aggregated before the shuffle, and joins are skew-safe
    for high-degree nodes. Each iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    endpoint_cols = pairs_df.columns
    directed_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node > root")
    edges_df = materialize(directed_df.distinct())
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
        release(previous_df)
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return not nodes_df.agg(bool_or("unsettled")).first()[0]


def _min_neighbours(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = skew_safe_join(
        edges_df.toDF("larger", "middle"),
        _min_neighbours(edges_df, "middle"),
        "middle",
        "left",
    )
    return joined_df.select(
        col("larger").alias("node"), least("middle", "lowest").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return skew_safe_join(edges_df, _min_neighbours(edges_df, "node"), "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )
