"""Find the items shared by pairs of nodes, without collecting any node's items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vetferry.operators.joins import skew_join, lookup_join
from vetferry.runtime.workspace import materialize


def shared_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Given distinct pairs `a, b`, return one row per pair and item that both nodes have.

    `items` must have distinct rows of `node` and the columns that identify an item. The node with fewer items is
    the probe side, so the cost of a pair is the size of its smaller item set.
    """
    item_cols = [name for name in items.columns if name != "node"]
    paired_nodes = materialize(
        pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    )
    items = materialize(lookup_join(items, paired_nodes, ["node"], "inner"))
    item_counts = materialize(items.groupBy("node").count())
    pairs_with_counts = lookup_join(
        pairs, item_counts.toDF("a", "size_a"), ["a"], "inner"
    )
    pairs_with_counts = lookup_join(
        pairs_with_counts,
        item_counts.toDF("b", "size_b"),
        ["b"],
        "inner",
        skew_like=pairs,
    )
    probe_nodes = materialize(
        pairs_with_counts.selectExpr("a", "b", "if(size_a <= size_b, a, b) AS node")
    )
    probe_items = skew_join(probe_nodes, items, ["node"]).selectExpr(
        "a", "b", "if(node = a, b, a) AS node", *item_cols
    )
    return lookup_join(
        materialize(probe_items), items, ["node", *item_cols], "inner"
    ).select("a", "b", *item_cols)
