"""Connected components for graphs of any size, diameter and degree skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows
from firmroll.operators.skew import HotKeys
from firmroll.sources.parquet import Written, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for each node connected to another node.

    ``edges`` is a two-column edge list. Each component is identified by its smallest node.
    """
    labels = compute_component_labels(edges)
    component_stats = labels.rows.groupBy("component").agg(
        F.min("node").alias("smallest"), count_rows().alias("size")
    )
    joined = HotKeys(labels.rows, ["component"], labels.row_count).join(
        labels.rows, component_stats
    )
    return joined.select("node", F.col("smallest").alias("component"), "size")


def compute_component_labels(edges: DataFrame) -> Written:
    """Label each connected ``node`` with a representative node of its ``component``.

    The graph is contracted until no edges remain (Boegeholz, Brand and Todor, 2020): each
    iteration merges every node into its minimum neighbour. Iterations alternate between ordering
    nodes by value and by a reseeded hash. Value order collapses a star or clique immediately, and
    hash order removes a constant fraction of the nodes regardless of path length. Every iteration
    is materialized, so losing an executor only recomputes part of one iteration.
    """
    remaining_edges = _materialize_edges(edges.toDF("a", "b"))
    mappings = []
    while remaining_edges.row_count or not mappings:
        mappings.append(
            write_scratch(
                _find_min_neighbours(remaining_edges.rows, len(mappings)), "neighbours"
            )
        )
        remaining_edges = _materialize_edges(
            _contract_edges(remaining_edges, mappings[-1].rows)
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        mapping_df = mapping.rows.toDF("start", "node")
        joined = HotKeys(mapping_df, ["node"], mapping.row_count).join(
            mapping_df, labels.rows, "left"
        )
        propagated_labels = joined.select(
            "start", F.coalesce("component", "node")
        ).toDF("node", "component")
        labels = write_scratch(propagated_labels, "labels")
    return labels


def _materialize_edges(edges: DataFrame) -> Written:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return write_scratch(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "links"
    )


def _explode_endpoints() -> Column:
    return F.explode(F.array("a", "b")).alias("node")


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours in this iteration's ordering."""
    edges_by_node = edges.select("a", "b", _explode_endpoints()).groupBy("node")
    if iteration % 2 == 0:
        return edges_by_node.agg(F.min("a").alias("component"))
    a, b = (
        F.struct(
            F.xxhash64(endpoint, F.lit(iteration)).alias("hash"),
            F.col(endpoint).alias("end"),
        )
        for endpoint in ("a", "b")
    )
    return edges_by_node.agg(F.min(F.least(a, b))["end"].alias("component"))


def _contract_edges(edges: Written, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    hot_keys = HotKeys(
        edges.rows.select(_explode_endpoints()), ["node"], edges.row_count
    )
    partly_relabelled = hot_keys.join(edges.rows.toDF("node", "b"), labels).select(
        "b", "component"
    )
    return hot_keys.join(partly_relabelled.toDF("node", "a"), labels).select(
        "a", F.col("component").alias("b")
    )
