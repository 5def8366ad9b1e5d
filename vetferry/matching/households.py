"""Group a clinic's client records into households and duplicate clusters using deterministic rules.

Each group is a connected component. Clients that share a key are linked to one representative rather than pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from vetferry.functions.ids import with_stable_ids
from vetferry.functions.text import family_name, is_missing, normalize_name
from vetferry.matching.names import select_normalized_names
from vetferry.model import CLIENT_KEY, CLIENTS, union_all
from vetferry.operators.components import (
    connected_components,
    build_star_edges,
    with_component_representatives,
    with_representatives,
)
from vetferry.operators.joins import skew_join, lookup_join
from vetferry.operators.overlap import shared_items
from vetferry.runtime.session import run_concurrently
from vetferry.runtime.workspace import materialize

# Lower bound for the name count above which a client ID is treated as a catch-all.
CATCH_ALL_NAME_THRESHOLD = 16


def assign_households(clients: DataFrame, pets: DataFrame) -> DataFrame:
    """Return each client that has a valid ID, with its household's size and representative (the lowest key).

    Two clients are linked if they share a name, or both a family name and a pet name.
    """
    nodes, names, edges = _build_shared_pet_graph(clients, pets, family_name("name"))
    households = connected_components(
        union_all([edges, build_star_edges(names, ["clinic_id", "name"])])
    )
    return with_component_representatives(
        nodes, households, ["source", "client_id"]
    ).selectExpr(
        *CLIENT_KEY,
        "head.source AS household_source",
        "head.client_id AS household_client_id",
        "size AS household_size",
    )


def find_duplicate_clients(clients: DataFrame, pets: DataFrame) -> DataFrame:
    """Return the key and stable `id` of each duplicate client, with the `surviving_id` to merge it into.

    Two clients are linked if they share both a name and a pet name. The lowest stable ID in each group survives.
    """
    nodes, _, edges = _build_shared_pet_graph(
        _filter_repeated_names(clients), pets, col("name")
    )
    linked = lookup_join(nodes, connected_components(edges), ["node"], "inner")
    members = with_representatives(
        materialize(with_stable_ids(linked, id=(CLIENTS.kind, CLIENTS.key))), ["id"]
    )
    return members.filter("id <> head.id").selectExpr(
        *CLIENT_KEY, "id", "head.id AS surviving_id"
    )


def _filter_repeated_names(clients: DataFrame) -> DataFrame:
    """Keep rows whose name repeats within their clinic. Names are counted by hash; collisions only keep extra rows."""
    hashed = clients.filter(~is_missing("name")).withColumn(
        "spelling", xxhash64("clinic_id", normalize_name("name"))
    )
    repeated_hashes = materialize(
        hashed.groupBy("spelling").count().filter("count > 1").select("spelling")
    )
    return materialize(
        lookup_join(hashed, repeated_hashes, ["spelling"], "inner").drop("spelling")
    )


def _build_shared_pet_graph(
    clients: DataFrame, pets: DataFrame, name_key: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return client nodes, their names, and edges between clients that share both a pet name and a `name_key`."""
    nodes = materialize(
        clients.filter(~is_missing("client_id"))
        .groupBy(*CLIENT_KEY)
        .agg(expr("count(DISTINCT name) AS name_count"))
        .withColumn("node", monotonically_increasing_id())
    )
    names, pet_names, (max_names, catch_all_count) = run_concurrently(
        clients.sparkSession,
        lambda: _get_node_names(clients, nodes),
        lambda: _get_node_names(pets, nodes),
        lambda: compute_catch_all_limit(nodes),
    )
    node_pets = pet_names.selectExpr("node", "name AS pet")
    families = names.select(
        "clinic_id", "node", "name_count", name_key.alias("family")
    ).distinct()

    family_pets = materialize(
        lookup_join(
            node_pets, families.filter(f"name_count <= {max_names}"), ["node"], "inner"
        )
    )
    edges = [build_star_edges(family_pets, ["clinic_id", "family", "pet"])]
    if catch_all_count:
        edges += _build_catch_all_edges(
            families.filter(f"name_count > {max_names}"), family_pets, node_pets
        )
    return nodes, names, union_all(edges)


def _get_node_names(records: DataFrame, nodes: DataFrame) -> DataFrame:
    node_names = lookup_join(
        select_normalized_names(records.filter(~is_missing("name"))),
        nodes,
        CLIENT_KEY,
        "inner",
    )
    return materialize(
        node_names.select("clinic_id", "node", "name_count", "name").distinct()
    )


def compute_catch_all_limit(nodes: DataFrame) -> tuple[int, int]:
    """Return the maximum name count for a regular client, and the number of catch-all clients that exceed it.

    Cross joining a catch-all's family names with its pets would be quadratic, so the same edges are built with
    a separate join strategy whose cost grows with the number of catch-alls. The limit doubles until it is at least
    that number, so that neither strategy fans out a row by more than the limit.
    """
    histogram = (
        nodes.filter("name_count > 0")
        .groupBy(expr("ceil(log2(name_count))"))
        .count()
        .take(64)
    )
    max_names = CATCH_ALL_NAME_THRESHOLD
    while (
        catch_all_count := sum(
            count for exponent, count in histogram if 2**exponent > max_names
        )
    ) > max_names:
        max_names *= 2
    return max_names, catch_all_count


def _build_catch_all_edges(
    families: DataFrame, family_pets: DataFrame, node_pets: DataFrame
) -> list[DataFrame]:
    """Link catch-alls to regular clients and to each other: join on family name, then filter by shared pet name."""
    join_key = ["clinic_id", "family"]
    catch_alls = families.selectExpr(*join_key, "node")
    representatives = family_pets.groupBy(*join_key, "pet").agg(expr("min(node) AS a"))
    matches = lookup_join(
        skew_join(representatives, catch_alls, join_key),
        node_pets,
        ["node", "pet"],
        "left_semi",
    )

    same_family_pairs = skew_join(
        catch_alls.toDF(*join_key, "a"), catch_alls.toDF(*join_key, "b"), join_key
    )
    pairs = materialize(same_family_pairs.filter("a < b").select("a", "b").distinct())
    return [
        matches.selectExpr("a", "node AS b"),
        shared_items(pairs, node_pets).select("a", "b").distinct(),
    ]
