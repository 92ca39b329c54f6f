"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.rows import join_skewed_lookup
from rainledger.sources.storage import checkpoint_to_shared_storage


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component. Roots are omitted.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The iteration count is logarithmic in path length, and adjacency lists are never materialized.
    """
    src_col, dst_col = input_edges_df.columns
    edges_df = input_edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges_df = checkpoint_to_shared_storage(
            edges_df.filter(F.col("node") != F.col("root")).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.toDF("centre", "neighbour").unionByName(
        edges_df.toDF("neighbour", "centre")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.filter(
        (F.col("least") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    roots_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.least("centre", F.min("neighbour")).alias("root"))
    )
    return join_skewed_lookup(
        edges_df.toDF("node", "centre"), roots_df, ["centre"]
    ).select("node", "root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    roots_df = edges_df.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("root")
    )
    child_node = F.when(F.col("neighbour") == F.col("root"), F.col("centre")).otherwise(
        F.col("neighbour")
    )
    return join_skewed_lookup(
        edges_df.toDF("centre", "neighbour"), roots_df, ["centre"]
    ).select(child_node.alias("node"), "root")
