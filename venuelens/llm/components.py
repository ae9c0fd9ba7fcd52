"""Distributed connected components for graphs too large for a single machine."""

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

from venuelens.llm.lookups import with_lookup
from venuelens.sources.workspace import materialize_to_parquet


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its connected component.

    The two input columns are treated as undirected edges; self-loops and nulls are ignored.
    Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a
    star in a number of iterations logarithmic in its size. The edge count never grows, and the
    neighbours of a high-degree node are never collected. Each step is materialized to shared
    storage.
    """
    edges = _materialise_edges(edge_list.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = with_lookup(edges, "lowest", col("root"), _min_neighbours(edges), "node")
    return _materialise_edges(
        joined.select("node", coalesce("lowest.root", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = with_lookup(edges, "lowest", col("node"), _min_neighbours(edges), "root")
    new_node = when(col("root") == col("lowest.root"), col("node")).otherwise(
        col("root")
    )
    return _materialise_edges(joined.select(new_node.alias("node"), "lowest.root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("key")).agg(F.min("root").alias("root"))


def _materialise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from larger to smaller node, deduplicate and materialize."""
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return materialize_to_parquet(
        edges.filter(col("node") != col("root")).select(*endpoints).distinct(), "links"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    violates_star = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
