"""Probabilistic record linkage of clients across a clinic's source systems.

Records are compared by name and by three traits: pet names, vets visited, and invoice dates and
amounts. The pairs are then scored by the model in `mixture`.

A record's *candidates* in another source match one of its names exactly or within one edit, or share both a family
name and a pet name with it. For an unnamed record, they are all records that share a pet name or an invoice.
Common names produce too many candidates to enumerate, and most carry the same evidence. The output therefore guarantees
that, for each record and each of its candidates, the record is paired with a record from the candidate's source that
shares at least the same trait types and matches at least as well by name. Stronger evidence is never dropped; among
candidates with equivalent evidence, the one with the lowest client ID is the representative.

An ID with very many names is a catch-all. It has the candidates of all its names plus those of an unnamed record,
under the same guarantee. Cross joining its names with its invoices would be quadratic, so it is only probed for the
traits of regular clients with a matching name, and catch-alls that are candidates by name are paired directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from vetferry.functions.ids import with_stable_ids
from vetferry.functions.text import family_name, given_name, is_missing, normalize_name
from vetferry.matching.households import (
    CATCH_ALL_NAME_THRESHOLD,
    compute_catch_all_limit,
)
from vetferry.matching.mixture import NAME_MATCHES, TRAITS, estimate_match_probabilities
from vetferry.matching.names import WALK_IN_CLIENT_ID, select_normalized_names
from vetferry.model import (
    SOURCE_CLINIC_KEY,
    CLIENT_KEY,
    CLIENTS,
    PAYMENTS,
    Batch,
    union_all,
)
from vetferry.operators.components import connected_components, with_representatives
from vetferry.operators.edits import find_one_edit_pairs
from vetferry.operators.grouping import apply_per_key
from vetferry.operators.joins import skew_join, lookup_join
from vetferry.operators.overlap import shared_items
from vetferry.runtime.session import run_concurrently, local_frame
from vetferry.runtime.workspace import materialize, materialize_small_result
from vetferry.vets.enrichment import HAS_VET_ID_CONDITION

_PATTERN_COLUMNS = ["name_match", *TRAITS, "namesakes"]
_PERSON_KEY = (*SOURCE_CLINIC_KEY, "node")
_TRAIT_VALUE_KEY = ("clinic_id", "trait", "value")
_BLOCKING_KEY = ("clinic_id", "block")


def score_client_pairs(records: Batch) -> DataFrame:
    """Return cross-source candidate pairs with their comparison results and `match_probability`."""
    _, scored_pairs = _link(records)
    return scored_pairs.selectExpr(
        "x.clinic_id",
        "x.source AS source_a",
        "x.client_id AS client_id_a",
        "y.source AS source_b",
        "y.client_id AS client_id_b",
        "name_match",
        *TRAITS,
        "match_probability",
    )


def build_merge_map(records: Batch, min_probability: float) -> DataFrame:
    """Map each linked record to the stable ID that should survive a merge.

    Links are transitive. In each cluster, the record with the lowest source and client ID survives.
    """
    if not 0 < min_probability <= 1:
        raise ValueError(
            f"The least probability must be above 0 and at most 1, not {min_probability}"
        )
    people, scored_pairs = _link(records)
    clusters = connected_components(
        scored_pairs.where(col("match_probability") >= min_probability)
    )
    linked = lookup_join(
        people.select(*CLIENT_KEY, "node"), clusters, ["node"], "inner"
    )
    linked_with_ids = materialize(
        with_stable_ids(linked, id=(CLIENTS.kind, CLIENTS.key))
    )
    members = with_representatives(linked_with_ids, ["source", "client_id", "id"])
    return members.selectExpr(
        *CLIENT_KEY, "id", "head.id AS surviving_id", "size AS record_count"
    )


def _link(records: Batch) -> tuple[DataFrame, DataFrame]:
    """Return the person nodes and their scored pairs: nodes `a, b` with profiles `x, y`."""
    spark = records.clients.sparkSession
    source_counts = records.clients.groupBy("clinic_id").agg(
        expr("count(DISTINCT source) AS systems")
    )
    clinics = materialize_small_result(
        source_counts.where("systems > 1").select("clinic_id")
    )
    records = Batch(
        *(
            df if entity is PAYMENTS else _filter_person_rows(df, clinics)
            for entity, df in records.items()
        )
    )
    people = _build_person_nodes(records.clients)
    traits, names = run_concurrently(
        spark,
        lambda: _extract_traits(records, people),
        lambda: _extract_names(records.clients, people),
    )
    profiles, shared_traits, name_keys = run_concurrently(
        spark,
        lambda: _build_profiles(people, traits),
        lambda: _filter_shared_values(traits),
        lambda: _filter_shared_values(_build_name_keys(names)),
    )
    # Pairs span two sources, so they can only share values found in multiple sources. This prunes most invoices.
    evidence = [
        df.where("across").drop("across", "sharers")
        for df in (name_keys, shared_traits)
    ]
    comparisons, (chance_agreement, person_count) = run_concurrently(
        spark,
        lambda: _compare_pairs(
            _generate_candidate_pairs(people, *evidence), profiles, *evidence
        ),
        lambda: _estimate_chance_agreement(profiles, names, shared_traits),
    )
    patterns = (
        comparisons.groupBy(*_PATTERN_COLUMNS)
        .agg(expr("count(*) AS pairs"))
        .toArrow()
        .to_pandas()
    )
    patterns = patterns.sort_values(_PATTERN_COLUMNS)
    patterns["match_probability"] = estimate_match_probabilities(
        patterns, chance_agreement, person_count
    )
    schema = comparisons.selectExpr(*_PATTERN_COLUMNS, "0D AS match_probability").schema
    scores = local_frame(spark, patterns[schema.names].itertuples(index=False), schema)
    return people, lookup_join(comparisons, scores, _PATTERN_COLUMNS, "inner")


def _filter_person_rows(df: DataFrame, clinics: DataFrame) -> DataFrame:
    """Keep rows for `clinics`, excluding the walk-in account and blank IDs, which do not identify a single person."""
    person_rows = df.where(
        ~is_missing("client_id") & (col("client_id") != WALK_IN_CLIENT_ID)
    )
    return lookup_join(person_rows, clinics, ["clinic_id"], "left_semi")


def _build_person_nodes(clients: DataFrame) -> DataFrame:
    """Return each client with a `name_count` and a `node` ID, ordered by client ID within each clinic and source."""
    name_counts = clients.groupBy(*CLIENT_KEY).agg(
        count_distinct(normalize_name("name")).alias("name_count")
    )
    return materialize(
        name_counts.orderBy(*CLIENT_KEY).withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _extract_names(clients: DataFrame, people: DataFrame) -> DataFrame:
    """Return each distinct `name` per person, with its `given` and `family` parts."""
    names = lookup_join(
        select_normalized_names(clients.where(~is_missing("name"))),
        people,
        CLIENT_KEY,
        "inner",
    ).distinct()
    names = materialize(names.drop("client_id"))
    return names.withColumns(
        {"given": given_name("name"), "family": family_name("name")}
    )


def _extract_traits(records: Batch, people: DataFrame) -> DataFrame:
    """Return each distinct `trait, value` per person. Values are hashed after the shuffle, as the hashes are larger."""
    pets = select_normalized_names(records.pets)
    invoices = records.invoices.select(
        *CLIENT_KEY, "vet_id", "invoice_date", "amount_cents"
    )
    hashes_sql = f"""stack(3,
        'pets', nvl2(name, xxhash64(name), NULL),
        'vets', if({HAS_VET_ID_CONDITION}, xxhash64(vet_id), NULL),
        'bills', if(invoice_date IS NOT NULL AND amount_cents <> 0, xxhash64(invoice_date, amount_cents), NULL)
    ) AS (trait, value)"""

    def hash_traits(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(*people.columns, hashes_sql)
            .where("value IS NOT NULL")
            .distinct()
            .drop("client_id")
        )

    return materialize(
        apply_per_key(
            union_all([pets, invoices]),
            CLIENT_KEY,
            lambda df: hash_traits(df.join(people, list(CLIENT_KEY))),
            for_hot=lambda df: hash_traits(
                lookup_join(df, people, CLIENT_KEY, "inner")
            ),
        )
    )


def _build_name_keys(names: DataFrame) -> DataFrame:
    """Build each person's name match keys: a `trait` from `NAME_MATCHES`, a `value`, and its frequency, `common`.

    `common` is the count of other people with the family name, times the count for the given name if it must match too.
    """
    unique_names = names.select("clinic_id", "name", "given", "family").distinct()
    for part in ("given", "family"):
        counts = names.groupBy("clinic_id", part).agg(
            expr(f"greatest(count(DISTINCT node) - 2, 0.5D) AS by_{part}")
        )
        unique_names = lookup_join(
            unique_names, counts, ["clinic_id", part], skew_like=names
        )
    unique_names = materialize(unique_names)
    stack_args = "2, 'exact', xxhash64(name), by_given * by_family, 'family_only', xxhash64(family), by_family"
    fuzzy_keys = find_one_edit_pairs(unique_names, ["clinic_id"], "name").selectExpr(
        "a.clinic_id",
        "explode(array(a.name, b.name)) AS name",
        "'one_edit' AS trait",
        "xxhash64(a.name, b.name) AS value",
        "greatest(a.by_given, b.by_given) * greatest(a.by_family, b.by_family) AS common",
    )
    keys = union_all(
        [
            unique_names.selectExpr(
                "clinic_id", "name", f"stack({stack_args}) AS (trait, value, common)"
            ),
            fuzzy_keys,
        ]
    )
    return materialize(
        lookup_join(
            names.drop("given", "family"),
            materialize(keys),
            ["clinic_id", "name"],
            "inner",
        )
    )


def _build_profiles(people: DataFrame, traits: DataFrame) -> DataFrame:
    """Add each person's clinic size and flags for which traits are present.

    `mixing` is the probability that two of the clinic's records come from different sources.
    """
    counts = people.groupBy("clinic_id", "source").count()
    clinic_stats = counts.groupBy("clinic_id").agg(
        expr("sum(count) AS clinic_size"),
        expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS mixing"),
    )
    trait_flags = traits.groupBy("node").agg(
        *(expr(f"bool_or(trait = '{t}') AS has_{t}") for t in TRAITS)
    )
    return materialize(
        lookup_join(
            lookup_join(people, materialize_small_result(clinic_stats), ["clinic_id"]),
            trait_flags,
            ["node"],
            skew_like=people,
        )
    )


def _filter_shared_values(values: DataFrame) -> DataFrame:
    """Keep rows whose value repeats within a clinic, adding its count (`sharers`) and cross-source flag (`across`)."""
    aggs = {
        "sharers": count("*"),
        "first_source": F.min("source"),
        "last_source": F.max("source"),
    }

    def aggregate_over_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*_TRAIT_VALUE_KEY))
                for name, agg in aggs.items()
            }
        )

    def aggregate_and_join(df: DataFrame) -> DataFrame:
        stats = df.groupBy(*_TRAIT_VALUE_KEY).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return lookup_join(
            df, materialize_small_result(stats), _TRAIT_VALUE_KEY, "inner"
        )

    shared = apply_per_key(
        values, _TRAIT_VALUE_KEY, aggregate_over_window, for_hot=aggregate_and_join
    ).where("sharers > 1")
    return materialize(
        shared.selectExpr(
            *values.columns, "sharers", "first_source < last_source AS across"
        )
    )


def _split(
    members: DataFrame, traits: DataFrame, trait: str, has_catch_alls: bool
) -> DataFrame:
    """Split blocks by the values of one trait. Catch-alls (`follows`) only join sub-blocks created by other members."""
    values = traits.where(col("trait") == trait).select("node", "value")
    sub_blocks = skew_join(members.where("NOT follows"), values, ["node"])
    if has_catch_alls:
        sub_blocks = materialize(sub_blocks)
        candidates = skew_join(
            members.where("follows"),
            sub_blocks.select(*_BLOCKING_KEY, "value").distinct(),
            _BLOCKING_KEY,
        )
        sub_blocks = union_all(
            [
                sub_blocks,
                lookup_join(candidates, values, ["node", "value"], "left_semi"),
            ]
        )
    return sub_blocks.withColumn("block", xxhash64("block", "value")).drop("value")


def _build_initial_blocks(
    name_keys: DataFrame, traits: DataFrame, max_names: int, has_catch_alls: bool
) -> DataFrame:
    """Assign people to candidate blocks, with the traits that may split each `block` further.

    `seeks` flags members whose candidates are the rest of the block. `follows` flags catch-alls in name-based blocks.
    """

    def assign_blocks(df: DataFrame, seeks_sql: str, splits_sql: str) -> DataFrame:
        follows_sql = f"name_count > {max_names} AND trait IN {NAME_MATCHES} AS follows"
        role_exprs = (f"{seeks_sql} AS seeks", follows_sql, f"{splits_sql} AS splits")
        return df.selectExpr(
            *_PERSON_KEY, "xxhash64(trait, value) AS block", *role_exprs
        )

    is_named = f"name_count BETWEEN 1 AND {CATCH_ALL_NAME_THRESHOLD}"
    name_blocks = assign_blocks(
        name_keys.where("trait <> 'family_only'"), "true", f"array{TRAITS}"
    )
    family_blocks = assign_blocks(
        name_keys.where("trait = 'family_only'"), "true", "array('bills', 'vets')"
    )
    trait_blocks = assign_blocks(
        traits.where("trait <> 'vets'"),
        f"NOT {is_named}",
        "array_remove(array('pets', 'vets'), trait)",
    )
    active_trait_blocks = lookup_join(
        trait_blocks,
        trait_blocks.where("seeks").select(*_BLOCKING_KEY).distinct(),
        _BLOCKING_KEY,
        "left_semi",
    )
    return union_all(
        [
            name_blocks,
            _split(family_blocks, traits, "pets", has_catch_alls),
            active_trait_blocks,
        ]
    )


def _find_catch_all_pairs(name_keys: DataFrame, traits: DataFrame) -> DataFrame:
    """Return catch-all pairs `a, b` that match by name, or share both a family name and a pet name."""
    join_key = list(_TRAIT_VALUE_KEY)
    left, right = (
        name_keys.selectExpr(
            *join_key, f"node AS {side}", f"source AS source_{side}"
        ).distinct()
        for side in "ab"
    )
    pairs = (
        skew_join(left, right, join_key).where("source_a < source_b").groupBy("a", "b")
    )
    pairs = materialize(pairs.agg(expr("bool_or(trait <> 'family_only') AS by_name")))
    family_pet_pairs = shared_items(
        pairs.where("NOT by_name"),
        traits.where("trait = 'pets'").select("node", "value"),
    )
    return union_all(
        [pairs.where("by_name").select("a", "b"), family_pet_pairs.select("a", "b")]
    )


def _with_block_anchors(members: DataFrame, sources: list[str]) -> DataFrame:
    """Add `anchors` and `crowded`, keeping only multi-source blocks with a `seeks` member, as others yield no pairs.

    A block's `anchors` are its lowest node from each source. It is `crowded` if it has any other members.
    """
    members = materialize(members)
    min_nodes = (
        F.min(when(col("source") == source, col("node"))).alias("anchor")
        for source in sources
    )
    anchors = array(
        *(
            struct(lit(source).alias("anchor_source"), node)
            for source, node in zip(sources, min_nodes)
        )
    )
    anchors = anchors.cast("ARRAY<STRUCT<anchor_source: STRING, anchor: BIGINT>>")
    blocks = members.groupBy(*_BLOCKING_KEY).agg(
        F.filter(anchors, lambda entry: entry.anchor.isNotNull()).alias("anchors"),
        expr("count(*) AS size"),
        expr("bool_or(seeks) AS sought"),
    )
    active_blocks = blocks.where("sought AND size(anchors) > 1")
    active_blocks = materialize(
        active_blocks.selectExpr(
            *_BLOCKING_KEY, "anchors", "size > size(anchors) AS crowded"
        )
    )
    return materialize(lookup_join(members, active_blocks, _BLOCKING_KEY, "inner"))


def _generate_candidate_pairs(
    people: DataFrame, name_keys: DataFrame, traits: DataFrame
) -> DataFrame:
    """Return distinct node pairs `a, b`, where the source of `a` sorts first.

    Within a block, each `seeks` member is paired with the lowest node from every other source. That is sufficient
    unless a source has several members in the block. Such `crowded` blocks are split by each trait in turn, as are
    any sub-blocks that remain `crowded`, until every combination of evidence has its own block.
    """
    max_names, catch_all_count = compute_catch_all_limit(people)
    sources = [
        source for (source,) in people.select("source").dropna().distinct().collect()
    ]
    members = _with_block_anchors(
        _build_initial_blocks(name_keys, traits, max_names, catch_all_count > 0),
        sources,
    )
    # Split on the most selective trait first, to minimise the sub-blocks that need further splitting.
    for trait in ("bills", "pets", "vets"):
        splittable = members.where(
            col("crowded") & array_contains("splits", trait)
        ).drop("anchors", "crowded")
        members = union_all(
            [
                members,
                _with_block_anchors(
                    _split(splittable, traits, trait, catch_all_count > 0), sources
                ),
            ]
        )

    pairs = (
        members.where("seeks")
        .selectExpr("source", "node", "inline(anchors)")
        .where("source <> anchor_source")
    )
    pair_exprs = (
        "if(source < anchor_source, node, anchor) AS a",
        "if(source < anchor_source, anchor, node) AS b",
    )
    pairs = pairs.selectExpr(*pair_exprs)
    if catch_all_count:
        pairs = union_all(
            [
                pairs,
                _find_catch_all_pairs(
                    name_keys.where(f"name_count > {max_names}"), traits
                ),
            ]
        )
    return materialize(pairs.distinct())


def _compare_pairs(
    pairs: DataFrame, profiles: DataFrame, name_keys: DataFrame, traits: DataFrame
) -> DataFrame:
    """Compute `_PATTERN_COLUMNS` for each pair. If several names match, use the closest match, then the rarest."""
    items = union_all([name_keys, traits]).selectExpr(
        "node", "trait", "value", "nvl(common, 0) AS common"
    )
    match_rank_sql = f"array_position(array{NAME_MATCHES}, trait)"
    agreements = shared_items(pairs, items).groupBy("a", "b")
    agreements = agreements.agg(
        expr(
            f"min(struct({match_rank_sql}, trait, common)) FILTER (WHERE {match_rank_sql} > 0) AS best"
        ),
        *(expr(f"bool_or(trait = '{t}') AS shares_{t}") for t in TRAITS),
    )
    enriched = lookup_join(
        pairs, profiles.selectExpr("node AS a", "struct(*) AS x"), ["a"], "inner"
    )
    enriched = lookup_join(
        enriched,
        profiles.selectExpr("node AS b", "struct(*) AS y"),
        ["b"],
        "inner",
        skew_like=pairs,
    )

    trait_exprs = (
        f"CASE WHEN shares_{t} THEN 'shared' WHEN x.has_{t} AND y.has_{t} THEN 'none' ELSE 'unknown' END AS {t}"
        for t in TRAITS
    )
    # Expected number of unrelated people whose name matches equally well, rounded to a power of two.
    chance_matches_sql = """pow(2, rint(log2(x.mixing * CASE WHEN best IS NULL THEN x.clinic_size
                                                    WHEN best.trait = 'family_only' THEN best.common
                                                    ELSE best.common / x.clinic_size END))) AS namesakes"""
    pattern_exprs = (
        "nvl(best.trait, 'unnamed') AS name_match",
        *trait_exprs,
        chance_matches_sql,
    )
    return materialize(
        enriched.join(agreements, ["a", "b"], "left").selectExpr(
            "a", "b", "x", "y", *pattern_exprs
        )
    )


def _estimate_chance_agreement(
    profiles: DataFrame, names: DataFrame, shared_traits: DataFrame
) -> tuple[dict[str, float], int]:
    """Return within-clinic chance agreement rates for each trait and the given name, and the total person count."""
    trait_counts = [expr(f"count_if(has_{trait}) AS {trait}") for trait in TRAITS]
    clinic_counts = profiles.groupBy("clinic_id").agg(
        expr("count(*) AS given"), *trait_counts
    )
    eligible_counts = clinic_counts.unpivot([], ["given", *TRAITS], "trait", "holders")
    given_names = names.selectExpr(
        "clinic_id", "node", "'given' AS trait", "xxhash64(given) AS value"
    ).distinct()
    name_agreements = given_names.groupBy(*_TRAIT_VALUE_KEY).agg(
        expr("count(*) * (count(*) - 1D) AS agreements")
    )
    # A pair can agree on several values, so convert the mean number of agreements to a probability.
    mean_agreements_sql = (
        "(nvl(sum(agreements), 0) + 1) / (nvl(sum(holders * (holders - 1D)), 0) + 2)"
    )
    rates = (
        union_all(
            [
                shared_traits.selectExpr("trait", "sharers - 1D AS agreements"),
                name_agreements,
                eligible_counts,
            ]
        )
        .groupBy("trait")
        .agg(
            expr(f"-expm1(-{mean_agreements_sql}) AS chance"),
            expr("sum(holders) AS holders"),
        )
        .take(len(TRAITS) + 1)
    )
    chance_agreement = dict.fromkeys((*TRAITS, "given"), 0.5) | {
        row.trait: row.chance for row in rates
    }
    return chance_agreement, max((row.holders for row in rates), default=0)
