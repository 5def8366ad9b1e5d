"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the lowest-ranked of itself and its neighbours, under a new pseudo-random ranking.
The graph shrinks by a constant factor per pass, and fully contracted components are removed. A chain therefore
needs a logarithmic number of passes, and the total cost is a small multiple of the first pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from vetferry.operators.joins import lookup_join
from vetferry.operators.skew import coalesce_for_row_count
from vetferry.runtime.workspace import materialize, scratch_tables


def build_star_edges(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build edges `a, b` from each group's minimum `node` to its other nodes: n - 1 edges instead of n^2."""
    bounds = members.groupBy(*group_cols).agg(
        expr("min(node) AS a"), expr("max(node) AS _last")
    )
    hubs = bounds.filter("a < _last").drop("_last")
    return (
        lookup_join(members, hubs, group_cols, "inner")
        .filter("a < node")
        .selectExpr("a", "node AS b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for every node in the edge list `a, b`, ignoring self-loops.

    The component ID is one of the component's nodes, not necessarily the minimum.
    """
    mappings: list[DataFrame] = []
    with scratch_tables(edges.sparkSession) as write_scratch:
        graph = write_scratch(edges.filter("a <> b").select("a", "b"))
        while edge_count := graph.count():
            mappings.append(
                materialize(
                    coalesce_for_row_count(_moves(graph, len(mappings)), edge_count)
                )
            )
            graph = write_scratch(
                coalesce_for_row_count(_contract_graph(graph, mappings[-1]), edge_count)
            )
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component").limit(0)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "_final"), ["component"])
        labels = joined.selectExpr("node", "coalesce(_final, component) AS component")
    return labels


def with_component_representatives(
    nodes: DataFrame, components: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add each node's component `size` and `head`, the minimum struct of the `order` columns in its component.

    A node missing from `components` is treated as a singleton component.
    """
    members = materialize(lookup_join(nodes, components, ["node"]))
    singletons = members.filter("component IS NULL").withColumns(
        {"head": struct(*order), "size": expr("1L")}
    )
    return with_representatives(
        members.filter("component IS NOT NULL"), order
    ).unionByName(singletons.drop("component"))


def with_representatives(members: DataFrame, order: Sequence[str]) -> DataFrame:
    """Replace `component` with `head` and `size` on already labelled nodes, avoiding any work for isolated nodes."""
    summaries = members.groupBy("component").agg(
        F.min(struct(*order)).alias("head"), expr("count(*) AS size")
    )
    return lookup_join(members, summaries, ["component"], "inner").drop("component")


def _moves(graph: DataFrame, pass_number: int) -> DataFrame:
    # The first pass ranks by node ID, which contracts the output of `build_star_edges` in a single pass.
    rank_expr = f"xxhash64(seen, {pass_number})" if pass_number else "seen"
    neighbours = graph.selectExpr("explode(array(a, b)) AS node", "a", "b").selectExpr(
        "node", "explode(array(a, b)) AS seen"
    )
    return neighbours.groupBy("node").agg(
        expr(f"min_by(seen, {rank_expr}) AS component")
    )


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = lookup_join(graph, mapping.toDF("a", "new_a"), ["a"], "inner")
    relabelled = lookup_join(
        relabelled, mapping.toDF("b", "new_b"), ["b"], "inner", skew_like=graph
    )
    remaining_edges = relabelled.filter("new_a <> new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
