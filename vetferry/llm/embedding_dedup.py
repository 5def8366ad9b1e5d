"""Near-duplicate embedding detection: vectors are bucketed by spherical-cap filter and verified within each bucket.

Candidate pairs are never materialized, and large groups stay cheap:

- Identical vectors are deduplicated into one weighted node.
- Vectors within half the search angle of one centre are all linked, by the triangle inequality. Links within the
  largest such cliques are counted from their sizes, and members are compared only with non-members.
- A large bucket is split into chunks, and each pair of chunks forms a tile that any task can verify.
- A tile emits only counts and a spanning forest. Each pair is counted only in its first shared filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from vetferry.llm.batches import broadcast, lengths_to_offsets, split_batches_by_rows
from vetferry.llm.cap_filters import CapFilters
from vetferry.llm.corpus import sample_distinct
from vetferry.operators.components import (
    connected_components,
    with_component_representatives,
)
from vetferry.operators.joins import lookup_join
from vetferry.runtime.workspace import materialize, scratch_tables

Batches = Iterator[pa.RecordBatch]

NO_CLIQUE = -1
_CLIQUE_SAMPLE, _LEAST_SAMPLED_CLIQUE = 2000, 4
_ROWS_PER_BATCH = 2000


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so no square overflows."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimension)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_clique_centres(
    nodes: DataFrame, dimension: int, min_cosine: float
) -> np.ndarray:
    """Find the centres of dense clusters in a bounded sample. This only saves work: any centres give valid links."""
    unit_vectors = _to_unit_vectors(
        sample_distinct(nodes.select("vector"), _CLIQUE_SAMPLE).toArrow()["vector"],
        dimension,
    )
    unit_vectors = unit_vectors[np.lexsort(unit_vectors.T)]
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    centres = []
    while (sizes := adjacency.sum(axis=1)).max(initial=0) >= _LEAST_SAMPLED_CLIQUE:
        members = np.flatnonzero(adjacency[sizes.argmax()])
        vector_sum = unit_vectors[members].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        adjacency[members], adjacency[:, members] = False, False
    return np.reshape(centres, (-1, dimension))


def _build_postings(
    nodes: DataFrame, filters: CapFilters, threshold: float
) -> DataFrame:
    """Return `node, weight, clique, filters` per node. Vectors of different lengths never share a clique or filter."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    model_broadcast = broadcast(
        nodes.sparkSession,
        (filters, _find_clique_centres(nodes, filters.dimension, min_cosine)),
    )

    def decode(batches: Batches) -> Batches:
        filters, centres = model_broadcast.value
        for batch in split_batches_by_rows(batches, _ROWS_PER_BATCH):
            unit_vectors = _to_unit_vectors(batch["vector"], filters.dimension)
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            nearest = np.column_stack(
                [np.full(len(unit_vectors), min_cosine), unit_vectors @ centres.T]
            ).argmax(axis=1)
            rows, filter_ids = filters.passed(unit_vectors)
            filter_ids = (filter_ids * (filters.dimension + 1) + lengths[rows])[
                np.argsort(rows, kind="stable")
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "weight": batch["weight"],
                    "clique": np.where(
                        nearest > 0,
                        nearest * (filters.dimension + 1) + lengths,
                        NO_CLIQUE,
                    ),
                    "filters": pa.ListArray.from_arrays(
                        lengths_to_offsets(
                            np.bincount(rows, minlength=len(unit_vectors))
                        ),
                        filter_ids,
                    ),
                }
            )

    return nodes.mapInArrow(
        decode, "node BIGINT, weight BIGINT, clique BIGINT, filters ARRAY<BIGINT>"
    )


def _find_shared_filters(entries: DataFrame, chunk: int) -> DataFrame:
    """Return filters with candidate pairs, their largest clique (`main`), and chunk counts for it and the rest."""
    clique_counts = entries.groupBy("filter", "clique").count()
    largest_clique = F.max(when(col("clique") != NO_CLIQUE, struct("count", "clique")))
    bucket_sizes = clique_counts.groupBy("filter").agg(
        F.sum("count").alias("size"), largest_clique.alias("main")
    )
    return bucket_sizes.filter("size > greatest(main.count, 1)").selectExpr(
        "filter",
        "main.clique AS main",
        f"ceil((size - nvl(main.count, 0)) / {chunk}) AS other_chunks",
        f"ceil(nvl(main.count, 0) / {chunk}) AS main_chunks",
    )


def _assign_tiles(
    entries: DataFrame, shared_filters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per node and assigned tile, with the node's vector and its shared filters preceding the tile's."""
    chunk_expr = "if(clique <=> main, other_chunks + pmod(xxhash64(node), main_chunks), pmod(xxhash64(node), other_chunks))"
    partner_count_expr = "other_chunks + if(clique <=> main, 0, main_chunks)"
    assignment = expr(
        f"struct(filter, {chunk_expr} AS chunk, {partner_count_expr} AS partners)"
    )
    by_node = lookup_join(entries, shared_filters, ["filter"], "inner").groupBy(
        "node", "clique"
    )
    by_node = by_node.agg(sort_array(collect_list(assignment)).alias("seats")).join(
        nodes, "node"
    )
    assignments = by_node.selectExpr(
        "*", "seats.filter AS filters", "posexplode(seats) AS (place, seat)"
    ).drop("seats")
    return assignments.selectExpr(
        "*", "explode(sequence(0L, seat.partners - 1)) AS partner"
    ).selectExpr(
        "seat.filter",
        "least(seat.chunk, partner) AS low",
        "greatest(seat.chunk, partner) AS high",
        "seat.chunk",
        "node",
        "weight",
        "clique",
        "vector",
        "slice(filters, 1, place) AS earlier",
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup rows sorted by tile into tables of complete tiles, yielding each with its tile offsets."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [batch] if pending is None else [*pending.to_batches(), batch]
        )
        keys = np.column_stack(
            [table[name].to_numpy() for name in ("filter", "low", "high")]
        )
        tile_offsets = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        yield table[: tile_offsets[-1]], tile_offsets
        pending = table[tile_offsets[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _shares_earlier_filter(
    earlier_filters: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of tile members that share an earlier filter."""
    _, column, counts = np.unique(
        earlier_filters[offsets[0] : offsets[-1]],
        return_inverse=True,
        return_counts=True,
    )
    member = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    is_shared = counts > 1
    incidence = np.zeros((len(offsets) - 1, is_shared.sum() + 1), np.float32)
    incidence[member, (is_shared.cumsum() * is_shared)[column]] = 1
    return incidence[:, 1:] @ incidence[:, 1:].T > 0


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]


def _verify_candidates(tiles: DataFrame, dimension: int, threshold: float) -> DataFrame:
    """Return each linked `node` per tile, its total neighbour weight (`links`) and its local component root (`hub`)."""

    def verify(batches: Batches) -> Batches:
        for table, tile_offsets in _rebatch_by_tile(batches):
            low, high, chunk, node, weight, clique = (
                table[name].to_numpy()
                for name in ("low", "high", "chunk", "node", "weight", "clique")
            )
            vectors = _to_scaled_matrix(table["vector"], dimension)
            norms = np.linalg.norm(vectors, axis=1)
            earlier_filters = pc.list_flatten(table["earlier"]).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(table["earlier"]).to_numpy()
            )
            # Members are compared only if both their chunk keys and their clique keys differ.
            unique_key = NO_CLIQUE - np.arange(len(node))
            chunk_key = np.where(low == high, unique_key, chunk)
            clique_key = np.where(clique == NO_CLIQUE, unique_key, clique)

            links, hub = np.zeros_like(node), node.copy()
            for start, end in pairwise(tile_offsets):
                tile = slice(start, end)
                adjacency = (
                    vectors[tile] @ vectors[tile].T / np.outer(norms[tile], norms[tile])
                    >= threshold
                )
                adjacency &= (chunk_key[tile] != chunk_key[tile, None]) & (
                    clique_key[tile] != clique_key[tile, None]
                )
                if adjacency.any():
                    adjacency &= ~_shares_earlier_filter(
                        earlier_filters, offsets[start : end + 1]
                    )
                    links[tile], hub[tile] = (
                        adjacency @ weight[tile],
                        node[tile][_label_components(adjacency)],
                    )
            yield pa.record_batch({"node": node, "links": links, "hub": hub}).filter(
                links > 0
            )

    sorted_tiles = tiles.repartition("filter", "low", "high").sortWithinPartitions(
        "filter", "low", "high", "node"
    )
    return sorted_tiles.mapInArrow(verify, "node BIGINT, links BIGINT, hub BIGINT")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    chunk: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates, returning `vec_id, n_links, component_id, kept` for every `vec_id, embedding` row.

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. There are no false
    positives, and a pair exactly at the threshold is found with probability `recall`. `component_id` is the smallest
    ID in the connected component, and rows with that ID are marked `kept`. A task compares two chunks of about
    `chunk` vectors at a time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    lengths are never linked. Duplicate rows are all returned and link to each other. `component_id` is null only if
    the component has no non-null ID. Other columns are ignored, and an empty table gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    df = embeddings.selectExpr("vec_id", "embedding AS vector").withColumn(
        "usable", expr(f"({is_valid}) <=> true")
    )
    df = df.withColumn("copy", unhex(sha2(col("vector").cast("string"), 256)))

    with scratch_tables(embeddings.sparkSession) as scratch:
        by_vector = df.filter("usable").groupBy("copy", "vector")
        nodes = by_vector.agg(
            F.min("vec_id").alias("least"), count("*").alias("weight")
        )
        nodes = scratch(nodes.withColumn("node", monotonically_increasing_id()))
        num_nodes, dimension = nodes.selectExpr(
            "count(*)", "nvl(max(size(vector)), 1)"
        ).first()
        filters = CapFilters(dimension, num_nodes, threshold, recall, seed)

        vectors = nodes.select("node", "weight", "vector")
        postings = scratch(_build_postings(vectors, filters, threshold))
        entries = postings.select("node", "clique", explode("filters").alias("filter"))
        tiles = _assign_tiles(
            entries, scratch(_find_shared_filters(entries, chunk)), vectors
        )

        members = postings.filter(col("clique") != NO_CLIQUE).drop("filters")
        cliques = members.groupBy("clique").agg(
            F.sum("weight").alias("total"), F.min("node").alias("hub")
        )
        clique_links = lookup_join(members, cliques, ["clique"], "inner").selectExpr(
            "node", "total - weight AS links", "hub"
        )
        links = _verify_candidates(tiles, dimension, threshold).unionByName(
            clique_links
        )
        links = scratch(links.groupBy("node", "hub").agg(F.sum("links").alias("links")))

        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes.join(degrees, "node", "left").selectExpr(
            "node",
            "copy",
            "weight - 1 + nvl(links, 0) AS n_links",
            "least IS NULL AS unnamed",
            "least",
        )
        components = connected_components(links.selectExpr("hub AS a", "node AS b"))
        representatives = with_component_representatives(
            node_stats, components, ["unnamed", "least"]
        )
        valid_df = lookup_join(
            scratch(df.filter("usable").select("vec_id", "copy")),
            representatives,
            ["copy"],
            "inner",
        )
        invalid_df = df.filter("NOT usable").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result = valid_df.selectExpr(
            "vec_id", "n_links", "head.least AS component_id"
        ).unionByName(invalid_df)
        return materialize(result.withColumn("kept", expr("vec_id <=> component_id")))
