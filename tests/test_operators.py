"""Test the generic DataFrame operators against brute-force results and on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support import (
    force_large_input_plans,
    row_multiset,
    find_connected_groups,
    get_executed_plan,
    settings,
)
from vetferry.operators import components
from vetferry.operators.edits import BLOCK_SIZE, find_one_edit_pairs
from vetferry.operators.frequent import find_frequent_keys
from vetferry.operators.joins import (
    LOOKUP_JOIN_TYPES,
    skew_join,
    lookup_join,
    sparse_lookup_join,
)
from vetferry.operators.multisets import repeat_rows, except_all
from vetferry.operators.ordered import (
    with_running_aggregates,
    preceding_max,
    preceding_min,
    running_sum,
)
from vetferry.operators.overlap import shared_items
from vetferry.operators.ranking import top_n_per_group, top_n
from vetferry.operators.versions import as_of_join


@pytest.fixture
def unmerged_tasks(spark):
    """Force large-input plans with 16 shuffle partitions and no AQE coalescing, so rows per task can be counted."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    with force_large_input_plans(spark, 500), settings(spark, conf):
        yield


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_lookup_join_matches_native_join(frame, either_size, how):
    keys = ["hot"] * 30 + ["unlisted"] * 20 + [None] * 20 + ["cold", "other"]
    df = frame([(key, n % 3) for n, key in enumerate(keys)], "key STRING, n INT")
    lookup_df = frame(
        [("hot", "H"), ("cold", "C"), ("spare", "S"), (None, "N")],
        "key STRING, value STRING",
    )
    assert row_multiset(lookup_join(df, lookup_df, ["key"], how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_broadcasts_only_within_threshold(spark):
    df = spark.range(10_000_000)
    lookup_df = spark.range(1000)
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(df, lookup_df, ["id"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert "Broadcast" not in get_executed_plan(lookup_join(df, lookup_df, ["id"]))


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, unmerged_tasks
):
    df = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).groupBy(expr("id AS key")).count()
    assert max_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_share(lookup_join(df, lookup_df, ["key"])) < 0.2


def test_lookup_join_rejects_key_types_that_hash_differently(frame, large):
    with pytest.raises(TypeError, match="key"):
        lookup_join(frame([(1,)], "key INT"), frame([(1,)], "key BIGINT"), ["key"])


def test_skew_join_matches_native_join(frame, large):
    left_df = frame(
        list(zip("a" * 20 + "b" * 9 + "cd", range(99))), "key STRING, x INT"
    )
    right_df = frame(
        list(zip("a" + "b" * 9 + "c" * 20 + "e", range(99))), "key STRING, y INT"
    )
    assert row_multiset(skew_join(left_df, right_df, ["key"])) == row_multiset(
        left_df.join(right_df, "key")
    )


def test_running_aggregates_match_python_loop(frame, either_size):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None] * 3 + ["cold"]
    rows = [
        (rng.choice(groups), step, rng.choice([None, None, *range(-5, 5)]))
        for step in range(80)
    ]
    rows.append(("single", 0, None))
    expected, values_by_group = [], defaultdict(list)
    for group, step, value in rows:
        preceding = list(values_by_group[group])
        values_by_group[group] += [] if value is None else [value]
        running_total = sum(values_by_group[group]) if values_by_group[group] else None
        expected.append(
            (
                group,
                step,
                value,
                running_total,
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )

    aggregates = {
        "sum": running_sum("value"),
        "max": preceding_max("value"),
        "min": preceding_min("value"),
    }
    unordered_df = frame(rng.sample(rows, len(rows)), "g STRING, step INT, value INT")
    assert row_multiset(
        with_running_aggregates(unordered_df, ["g"], ["step"], aggregates)
    ) == row_multiset(expected)


def test_running_aggregates_spread_hot_group_across_partitions(spark, unmerged_tasks):
    df = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id % 999) AS g", "id")
    assert (
        max_partition_share(
            with_running_aggregates(df, ["g"], ["id"], {"sum": running_sum("id")})
        )
        < 0.2
    )


def test_as_of_join_selects_latest_effective_version(frame, either_size):
    versions = [
        ("a", 10, "first"),
        ("a", 20, None),
        ("a", 30, "third"),
        ("a", None, "undated"),
    ]
    expected = [
        ("a", 9, None),
        ("a", 10, "first"),
        ("a", 19, "first"),
        ("a", 25, None),
        ("a", None, None),
    ]
    expected += [("b", 30, None), (None, 30, None), *[("a", 31, "third")] * 9]
    df = frame([row[:2] for row in expected], "key STRING, moment INT")
    actual_df = as_of_join(
        df,
        frame(versions, "key STRING, since INT, name STRING"),
        "key",
        "moment",
        "since",
    )
    assert row_multiset(actual_df) == row_multiset(expected)


def test_top_n_sorts_nulls_first_and_gives_ties_distinct_row_numbers(frame):
    df = frame([("b",), ("a",), (None,), ("a",), ("c",)], "name STRING")
    assert row_multiset(top_n(df, ["name"], 4)) == row_multiset(
        [(1, None), (2, "a"), (3, "a"), (4, "b")]
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS g", "id")
    top_df = top_n_per_group(df, ["g"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert row_multiset(top_df) == row_multiset(
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )
    with pytest.raises(ValueError):
        top_n_per_group(df, ["g"], ["id"], 1_000_000)


def test_except_all_returns_multiset_difference(frame, either_size):
    left_rows = [("a", 1)] * 11 + [(None, 2)] * 2 + [("b", 3)]
    right_rows = [("a", 1), (None, 2), ("b", 3), ("b", 3)]
    actual_df = except_all(
        frame(left_rows, "k STRING, n INT"),
        frame(right_rows, "k STRING, n INT").select("n", "k"),
    )
    assert row_multiset(actual_df) == Counter(left_rows) - Counter(right_rows)


def test_repeat_rows_spreads_copies_across_partitions(frame, unmerged_tasks):
    repeated_df = repeat_rows(frame([("a", 30_001)], "k STRING, n BIGINT"), "n")
    assert repeated_df.count() == 30_001
    assert max_partition_share(repeated_df) < 0.2


def test_frequent_keys_threshold_is_inclusive(spark):
    df = spark.range(100_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 1000 THEN -2 ELSE id END AS k"
    )
    assert row_multiset(find_frequent_keys(df, ["k"], 0.01)) == row_multiset(
        [(-1, 1000, 100_000)]
    )


def test_shared_items_match_set_intersections(frame, either_size):
    items_by_node = {0: set(range(40)), 1: {1, 2, 99}, 2: {2}, 3: {50}, 4: set()}
    pairs = list(combinations(items_by_node, 2))
    items_df = frame(
        [(node, item) for node in items_by_node for item in items_by_node[node]],
        "node BIGINT, item INT",
    )
    actual_df = shared_items(frame(pairs, "a BIGINT, b BIGINT"), items_df)
    assert row_multiset(actual_df) == row_multiset(
        (a, b, item) for a, b in pairs for item in items_by_node[a] & items_by_node[b]
    )


def test_connected_components_match_union_find(frame, either_size):
    rng = random.Random(1)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(45)] + [
        (500, n) for n in range(100, 130)
    ]
    nodes_by_component = defaultdict(list)
    for node, component in components.connected_components(
        frame(edges, "a BIGINT, b BIGINT")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == find_connected_groups(
        (a, b) for a, b in edges if a != b
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    iterations, original_moves = [], components._moves
    monkeypatch.setattr(
        components,
        "_moves",
        lambda graph, n: iterations.append(n) or original_moves(graph, n),
    )
    labels_df = components.connected_components(
        spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [
        row["count"] for row in labels_df.groupBy("component").count().collect()
    ] == [2001]
    assert len(iterations) <= 16


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(frame):
    texts = {
        "".join(letters)
        for size in range(5)
        for letters in product("aé🐶", repeat=size)
    }
    rng = random.Random(2)
    for size in (BLOCK_SIZE - 1, BLOCK_SIZE, BLOCK_SIZE + 1, 2 * BLOCK_SIZE, 1500):
        text = "".join(rng.choices("ab🐶", k=size))
        for i in (0, BLOCK_SIZE - 2, BLOCK_SIZE - 1, BLOCK_SIZE, size - 1, size):
            texts |= {
                text,
                text[:i] + text[i + 1 :],
                text[:i] + "z" + text[i + 1 :],
                text[:i] + "y" + text[i:],
            }
    rows = [(1, text) for text in texts] + [(2, "aaaz")]
    actual_df = find_one_edit_pairs(
        frame(rows, "scope INT, text STRING"), ["scope"], "text"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert row_multiset(actual_df.select("a.text", "b.text")) == row_multiset(expected)


def test_sparse_lookup_join_does_not_shuffle_unmatched_rows(spark):
    df = spark.range(5000).selectExpr("nullif(id % 2500, 7) AS key", "id")
    lookup_df = (
        spark.range(40_000)
        .filter("id % 100 = 0")
        .selectExpr("id AS key", "md5(string(id)) AS label")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        actual_df = sparse_lookup_join(df, lookup_df, ["key"])
        assert "LeftAnti, BuildRight" in get_executed_plan(actual_df)
        assert row_multiset(actual_df) == row_multiset(
            df.join(lookup_df, "key", "left")
        )
