"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.plans.joins import lookup_join
from platelens.plans.staging import Measured, materialize_and_measure


def _priority(node: Column | str) -> Column:
    """Order nodes by hash, so that chains of consecutive IDs do not slow convergence."""
    return F.struct(F.xxhash64(node).alias("hash"), F.coalesce(node).alias("node"))


def build_star_edges(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Build ``a``-``b`` edges from each node to its group's centre, avoiding all-pairs edges."""
    centres = (
        memberships.groupBy(group_col)
        .agg(
            F.min(_priority(node_col))["node"].alias("b"), F.count("*").alias("members")
        )
        .filter(F.col("members") > 1)
        .drop("members")
    )
    edges = lookup_join(memberships, centres, [group_col], spread_by=node_col)
    return edges.select(F.col(node_col).alias("a"), "b")


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, *, spread_by: str
) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if their nodes are connected.

    ``edges`` has the columns ``a`` and ``b``. Each iteration relabels every node with the minimum
    node in its neighbourhood, in hash order, and removes self-loops. The graph shrinks
    geometrically and converged components drop out. Each iteration is checkpointed, so losing an
    executor costs at most one iteration.
    """
    label_maps = []
    active_edges = _deduplicate_edges(edges)
    while active_edges.rows:
        label_maps.append(_find_min_neighbours(active_edges.table))
        active_edges = _deduplicate_edges(
            _relabel_edges(active_edges.table, label_maps[-1])
        )

    labelled = df.withColumn("component", F.col(node_col))
    if not label_maps:
        return labelled
    final_label_map = label_maps.pop()
    while label_maps:
        composed = _relabel_nodes(
            label_maps.pop().table, "new_name", final_label_map, "old_name"
        )
        final_label_map = materialize_and_measure(
            composed.select("old_name", "new_name")
        )
    return _relabel_nodes(labelled, "component", final_label_map, spread_by)


def _deduplicate_edges(edges: DataFrame) -> Measured:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_and_measure(
        normalized.filter(F.col("a") != F.col("b")).distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> Measured:
    min_node = F.least(_priority("a"), _priority("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("old_name"), min_node.alias("first")
    )
    return materialize_and_measure(
        endpoints.groupBy("old_name").agg(F.min("first")["node"].alias("new_name"))
    )


def _relabel_edges(edges: DataFrame, label_map: Measured) -> DataFrame:
    edges = edges.withColumn("edge", F.xxhash64("a", "b"))
    return _relabel_nodes(
        _relabel_nodes(edges, "a", label_map, "edge"), "b", label_map, "edge"
    )


def _relabel_nodes(
    df: DataFrame, column: str, label_map: Measured, spread_by: str
) -> DataFrame:
    joined = lookup_join(
        df, label_map.renamed(column, "_new"), [column], "left", spread_by=spread_by
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
