"""Tests for household grouping and record linkage. All people, pets and bills are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations_with_replacement, permutations
from string import ascii_lowercase

import pytest

from tests.examples import SCHEMAS, make_dirty_tables, make_in_memory_exports
from tests.support import (
    force_large_input_plans,
    row_multiset,
    find_connected_groups,
    stable_id,
)
from vetferry import Migration
from vetferry.functions.ids import with_stable_ids
from vetferry.matching.households import CATCH_ALL_NAME_THRESHOLD, assign_households
from vetferry.matching.linkage import build_merge_map, score_client_pairs
from vetferry.matching.mixture import NAME_MATCHES, TRAITS
from vetferry.operators.overlap import shared_items
from vetferry.sources.feeds import SYSTEM_ONE, SYSTEM_THREE

NAMES_SCHEMA = "source STRING, clinic_id STRING, client_id STRING, name STRING"


def test_households_match_brute_force_with_catch_all_clients(frame, either_size):
    rng = random.Random(3)
    names = {
        f"c{n:02}": {f"g{rng.randrange(9)} f{rng.randrange(14)}" for _ in range(n % 3)}
        for n in range(50)
    }
    pets = {
        client: {f"pet{rng.randrange(9)}" for _ in range(rng.randrange(3))}
        for client in names
    }
    names["v"], pets["v"] = {"v f16"}, {"pet1"}
    catch_all_clients = {
        "w": ("f", "pet1"),
        "x": ("k", "tom"),
        "y": ("k", "tom"),
        "z": ("k", "rex"),
    }
    for client, (surname_prefix, pet) in catch_all_clients.items():
        names[client] = {
            f"{client} {surname_prefix}{n}" for n in range(CATCH_ALL_NAME_THRESHOLD + 1)
        }
        pets[client] = {pet, f"only {client}"}

    def is_linked(a: str, b: str) -> bool:
        surnames_a, surnames_b = (
            {name.split()[-1] for name in names[client]} for client in (a, b)
        )
        return a == b or bool(
            names[a] & names[b] or surnames_a & surnames_b and pets[a] & pets[b]
        )

    expected = find_connected_groups(
        pair for pair in combinations_with_replacement(names, 2) if is_linked(*pair)
    )
    assert ["x", "y"] in expected and ["z"] in expected and ["w"] not in expected
    clients_df, pets_df = (
        frame(
            [
                ("s", "north", client, name)
                for client in table
                for name in table[client] or [None]
            ],
            NAMES_SCHEMA,
        )
        for table in (names, pets)
    )
    actual_df = assign_households(clients_df, pets_df).select(
        "client_id", "household_client_id", "household_size"
    )
    assert row_multiset(actual_df) == row_multiset(
        (client, group[0], len(group)) for group in expected for client in group
    )


def town(seed: int) -> tuple[dict[str, list], set[tuple[str, str]]]:
    """Generate households in two systems, with typos and name collisions. Return the tables and true match pairs."""
    rng = random.Random(seed)

    def make_random_names(count: int) -> list[str]:
        return ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(count)]

    given_names = make_random_names(25)
    surnames = make_random_names(120)
    pet_names = make_random_names(80)
    tables, true_matches = defaultdict(list), set()
    for household_id in range(400):
        surname = rng.choice(surnames)
        pet = rng.choice(pet_names)
        for given_name in rng.sample(given_names, rng.choice([1, 1, 2])):
            client_id = f"{household_id}-{given_name}"
            vet_id = f"v{rng.randrange(40)}"
            systems = rng.choice(
                [[SYSTEM_ONE], [SYSTEM_THREE], [SYSTEM_ONE, SYSTEM_THREE]]
            )
            true_matches |= {(client_id, client_id)} if len(systems) == 2 else set()
            for source in systems:
                name = f"{given_name} {surname}"[: -1 if rng.random() < 0.1 else None]
                tables["staged_clients"].append(
                    ("town", client_id, rng.choice([name, name.upper()]), source)
                )
                tables["staged_pets"] += [("town", "p", client_id, pet, source)] * (
                    rng.random() < 0.85
                )
                feed = "sys1_invoices" if source == SYSTEM_ONE else "sys3_ledger"
                for invoice_vet_id in rng.choices(
                    [vet_id, vet_id, "UNKNOWN", None], k=rng.randrange(4)
                ):
                    tables[feed].append(
                        (
                            "town",
                            "i",
                            client_id,
                            invoice_vet_id,
                            rng.randrange(1, 9999),
                            "2021-01-01",
                        )
                    )
    return dict.fromkeys(SCHEMAS, []) | tables, true_matches


def load_exported_records(spark, tables):
    return Migration(make_in_memory_exports(spark, tables)).exported()


def test_unsupervised_matching_outperforms_exact_name_baseline(spark):
    tables, true_matches = town(seed=4)
    pairs = score_client_pairs(load_exported_records(spark, tables)).collect()

    def compute_precision_recall(predicted_pairs) -> tuple[float, float]:
        predicted = {(pair.client_id_a, pair.client_id_b) for pair in predicted_pairs}
        return len(predicted & true_matches) / len(predicted), len(
            predicted & true_matches
        ) / len(true_matches)

    model_metrics = compute_precision_recall(
        pair for pair in pairs if pair.match_probability >= 0.5
    )
    baseline_metrics = compute_precision_recall(
        pair for pair in pairs if pair.name_match == "exact"
    )
    assert min(model_metrics) >= 0.93
    assert all(
        model > baseline for model, baseline in zip(model_metrics, baseline_metrics)
    )


def test_common_name_yields_few_pairs_but_covers_every_client(spark):
    clients = [
        ("town", f"c{n:03}", "Jo Doe", source)
        for n in range(200)
        for source in (SYSTEM_ONE, SYSTEM_THREE)
    ]
    pairs = score_client_pairs(
        load_exported_records(
            spark, dict.fromkeys(SCHEMAS, []) | {"staged_clients": clients}
        )
    ).collect()
    assert len(pairs) < len(clients)
    assert (
        len({pair.client_id_a for pair in pairs})
        == len({pair.client_id_b for pair in pairs})
        == 200
    )
    assert all(pair.match_probability < 0.5 for pair in pairs)


def make_client_tables(
    clients: dict[tuple[str, str], dict[str, set]],
) -> dict[str, list]:
    """Build export tables from a mapping of (source, client ID) to optional `names`, `pets`, `vets` and `bills`."""
    tables = {name: [] for name in SCHEMAS}
    for (source, client_id), attributes in clients.items():
        tables["staged_clients"] += [
            ("town", client_id, name, source)
            for name in attributes.get("names") or [None]
        ]
        tables["staged_pets"] += [
            ("town", "p", client_id, pet, source) for pet in attributes.get("pets", ())
        ]
        invoice_rows = tables[
            "sys1_invoices" if source == SYSTEM_ONE else "sys3_ledger"
        ]
        invoice_rows += [
            ("town", "i", client_id, vet_id, 0, None)
            for vet_id in attributes.get("vets", ())
        ]
        invoice_rows += [
            ("town", "i", client_id, None, cents, "2021-01-01")
            for cents in attributes.get("bills", ())
        ]
    return tables


def test_same_name_pair_with_shared_evidence_ranks_first(spark):
    name_only = {"names": {"Jo Doe"}}
    with_history = name_only | {"vets": {"v1"}, "bills": {1, 2, 3, 4, 5}}
    clients = {
        (source, client_id): attributes
        for source in (SYSTEM_ONE, SYSTEM_THREE)
        for client_id, attributes in [("c1", name_only), ("c2", with_history)]
    }
    best, *others = sorted(
        score_client_pairs(
            load_exported_records(spark, make_client_tables(clients))
        ).collect(),
        key=lambda pair: -pair[-1],
    )
    assert (best.client_id_a, best.client_id_b, best.vets, best.bills) == (
        "c2",
        "c2",
        "shared",
        "shared",
    )
    assert best.match_probability > others[0].match_probability


def test_matches_clients_with_alternate_or_missing_names(spark):
    tables, true_matches = town(seed=4)
    # The model needs some clients billed in both systems to learn that a shared bill indicates a match.
    for cents, (client_id, _) in enumerate(sorted(true_matches)[:40], start=20_000):
        for feed in ("sys1_invoices", "sys3_ledger"):
            tables[feed].append(("town", "i", client_id, None, cents, "2021-01-01"))
    history = {"pets": {"quince"}, "vets": {"v1"}, "bills": {123_456}}
    clients = {
        (SYSTEM_ONE, "married"): {
            "names": {"Ada Birch", "Ada Yew"},
            "pets": {"medlar"},
        },
        (SYSTEM_THREE, "married"): {"names": {"ada yew"}, "pets": {"medlar"}},
        (SYSTEM_ONE, "nameless"): history,
        (SYSTEM_THREE, "nameless"): history | {"names": {"Bo Elm"}},
    }
    extra_tables = make_client_tables(clients)
    pairs_df = score_client_pairs(
        load_exported_records(
            spark, {name: rows + extra_tables[name] for name, rows in tables.items()}
        )
    )
    matches_df = pairs_df.filter(
        "client_id_a IN ('married', 'nameless') AND match_probability > 0.9"
    )
    assert row_multiset(matches_df.select("client_id_b", "name_match")) == row_multiset(
        [("married", "exact"), ("nameless", "unnamed")]
    )


def test_catch_all_client_matches_on_each_name_and_shared_bills(spark):
    names = {f"{letter * 3} {letter * 4}" for letter in ascii_lowercase}
    clients = {(SYSTEM_THREE, name): {"names": {name}} for name in names}
    clients[SYSTEM_ONE, "misc"] = {"names": names, "bills": {1, 2, 3}}
    clients[SYSTEM_THREE, "billed"] = {"names": {"Bo Elm"}, "bills": {3}}
    pairs_df = score_client_pairs(
        load_exported_records(spark, make_client_tables(clients))
    ).select("client_id_b", "name_match")
    assert row_multiset(pairs_df) == row_multiset(
        [("billed", "unnamed"), *((name, "exact") for name in names)]
    )


def test_catch_all_client_pairs_with_strongest_name_and_surname_candidates(spark):
    def make_catch_all_names(prefix: str, *names: str) -> set[str]:
        return {
            *names,
            *(f"{prefix * 3} {prefix * 3}{i}" for i in range(CATCH_ALL_NAME_THRESHOLD)),
        }

    competing_client = {"names": {"Jo Doe", "Al Fir"}, "pets": {"rex", "tom"}}
    catch_all_client = {
        "names": make_catch_all_names("m", "Jo Doe", "Al Fir", "Bo Elm"),
        "vets": {"v1", "v2"},
        "pets": {"rex", "tom"},
    }
    clients = {
        (SYSTEM_ONE, "a"): competing_client,
        (SYSTEM_THREE, "a"): competing_client,
        (SYSTEM_ONE, "misc"): catch_all_client,
        (SYSTEM_THREE, "jo"): {"names": {"Jo Doe"}, "vets": {"v1"}},
        (SYSTEM_THREE, "kim"): {"names": {"Kim Elm"}, "pets": {"rex"}},
        (SYSTEM_THREE, "other"): {
            "names": make_catch_all_names("o", "Al Fir"),
            "vets": {"v2"},
        },
        (SYSTEM_THREE, "rest"): {
            "names": make_catch_all_names("r", "Sue Elm"),
            "pets": {"tom"},
        },
        (SYSTEM_THREE, "stranger"): {"names": make_catch_all_names("s", "Viv Elm")},
    }
    pairs_df = score_client_pairs(
        load_exported_records(spark, make_client_tables(clients))
    ).filter("client_id_a = 'misc' AND client_id_b <> 'a'")
    expected = {
        "jo": "exact",
        "kim": "family_only",
        "other": "exact",
        "rest": "family_only",
    }
    assert row_multiset(pairs_df.select("client_id_b", "name_match")) == row_multiset(
        expected.items()
    )


def test_candidate_pruning_retains_a_pair_with_equal_or_stronger_evidence(spark):
    rng = random.Random(7)
    value_pools = {
        "names": ["jo doe", "jo dee", "al doe", "kim oak"],
        "pets": "abcdef",
        "vets": "uvwxyz",
        "bills": range(1, 12),
    }
    clients = {
        (source, f"c{i}"): {
            attribute: set(rng.sample(pool, rng.randrange(3)))
            for attribute, pool in value_pools.items()
        }
        for source in (SYSTEM_ONE, SYSTEM_THREE)
        for i in range(120)
    }

    def compare_clients(x: tuple, y: tuple) -> tuple[int, set]:
        name_pairs = {(a, b) for a in clients[x]["names"] for b in clients[y]["names"]}
        has_typo_match = any({a, b} == {"jo doe", "jo dee"} for a, b in name_pairs)
        levels = [
            any(a == b for a, b in name_pairs),
            has_typo_match,
            any(a[-3:] == b[-3:] for a, b in name_pairs),
            True,
        ]
        return levels.index(True), {
            trait for trait in TRAITS if clients[x][trait] & clients[y][trait]
        }

    retained_evidence = defaultdict(list)
    pairs = score_client_pairs(
        load_exported_records(spark, make_client_tables(clients))
    ).collect()
    for pair in pairs:
        x, y = (pair.source_a, pair.client_id_a), (pair.source_b, pair.client_id_b)
        assert compare_clients(x, y) == (
            NAME_MATCHES.index(pair.name_match),
            {t for t in TRAITS if pair[t] == "shared"},
        )
        retained_evidence[x].append(compare_clients(x, y))
        retained_evidence[y].append(compare_clients(x, y))
    candidate_count = 0
    for x, y in permutations(clients, 2):
        level, shared = compare_clients(x, y)
        if x[0] != y[0] and (
            level < 2
            or level == 2
            and "pets" in shared
            or not clients[x]["names"]
            and shared - {"vets"}
        ):
            candidate_count += 1
            assert any(
                other_level <= level and other_shared >= shared
                for other_level, other_shared in retained_evidence[x]
            )
    assert len(pairs) < candidate_count / 4


def test_scores_match_across_small_and_large_input_plans(spark):
    records = load_exported_records(spark, make_dirty_tables(seed=5))
    small_plan_pairs = sorted(score_client_pairs(records).collect())
    with force_large_input_plans(spark):
        large_plan_pairs = sorted(score_client_pairs(records).collect())
    assert small_plan_pairs and [pair[:-1] for pair in small_plan_pairs] == [
        pair[:-1] for pair in large_plan_pairs
    ]
    assert [pair[-1] for pair in small_plan_pairs] == pytest.approx(
        [pair[-1] for pair in large_plan_pairs]
    )
    assert all(
        pair.source_a < pair.source_b and 0 <= pair.match_probability <= 1
        for pair in small_plan_pairs
    )


def test_merge_map_assigns_one_surviving_id_per_person(spark):
    tables, true_matches = town(seed=6)
    merges = build_merge_map(load_exported_records(spark, tables), 0.9).collect()
    correct_merges = [
        row
        for row in merges
        if row.surviving_id == stable_id(SYSTEM_ONE, "town", "client", row.client_id)
    ]
    assert len(correct_merges) >= 0.95 * len(merges) and len(
        correct_merges
    ) >= 0.8 * 2 * len(true_matches)
    assert {row.surviving_id for row in merges} == {
        row.id for row in merges if row.id == row.surviving_id
    }


def test_merge_map_is_empty_without_clients(spark):
    assert build_merge_map(
        load_exported_records(spark, dict.fromkeys(SCHEMAS, [])), 0.9
    ).isEmpty()


def test_compares_only_evidence_present_in_both_systems(spark, monkeypatch):
    compared_bills = []

    def spy_shared_items(pairs_df, items_df):
        compared_bills.extend(items_df.filter("trait = 'bills'").collect())
        return shared_items(pairs_df, items_df)

    monkeypatch.setattr("vetferry.matching.linkage.shared_items", spy_shared_items)
    clients = {
        (SYSTEM_ONE, "c1"): {"names": {"Jo Doe"}, "bills": set(range(1, 51))},
        (SYSTEM_THREE, "c2"): {"names": {"Jo Doe"}, "bills": set(range(50, 99))},
    }
    (pair,) = score_client_pairs(
        load_exported_records(spark, make_client_tables(clients))
    ).collect()
    assert (pair.name_match, pair.bills) == ("exact", "shared") and len(
        compared_bills
    ) == 2


def test_merge_map_generates_ids_only_for_linked_clients(frame, monkeypatch):
    clients_df = frame(
        [("s", "town", f"c{n}", n) for n in range(50)],
        NAMES_SCHEMA.replace("name STRING", "node BIGINT"),
    )
    scores_df = frame(
        [(3, 4, 0.95), (5, 6, 0.1)], "a BIGINT, b BIGINT, match_probability DOUBLE"
    )
    input_row_counts = []

    def spy_with_stable_ids(df, **ids):
        input_row_counts.append(df.count())
        return with_stable_ids(df, **ids)

    monkeypatch.setattr(
        "vetferry.matching.linkage._link", lambda _: (clients_df, scores_df)
    )
    monkeypatch.setattr(
        "vetferry.matching.linkage.with_stable_ids", spy_with_stable_ids
    )
    merges_df = build_merge_map(None, 0.9).select(
        "client_id", "surviving_id", "record_count"
    )
    surviving_id = stable_id("s", "town", "client", "c3")
    assert row_multiset(merges_df) == row_multiset(
        [("c3", surviving_id, 2), ("c4", surviving_id, 2)]
    ) and input_row_counts == [2]
