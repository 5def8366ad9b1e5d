"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some value is within half of r of both. Each distinct
fingerprint is therefore expanded to the Hamming ball of that radius, and fingerprints are matched on shared variants.
There are no false negatives, and regardless of data skew, rows per variant are bounded by the ball size: 65 for r = 2.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    expr,
    greatest,
    inline_outer,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from vetferry.llm.expressions import lower_ascii, to_valid_text, split_words
from vetferry.operators.components import (
    connected_components,
    with_component_representatives,
)
from vetferry.operators.joins import lookup_join
from vetferry.runtime.workspace import materialize

BITS = 64
MAX_DISTANCE = 4


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id, fingerprint`, where a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lower-cased, and repeated shingles count once per occurrence. A text shorter than
    `shingle_words` forms a single shingle, and a null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = documents.select(
        "doc_id",
        xxhash64("text").alias("content"),
        split_words(lower_ascii(to_valid_text())).alias("w"),
    )
    num_shingles = greatest(size("w") - (shingle_words - 1), lit(1))
    word_columns = [f"word{offset}" for offset in range(shingle_words)]
    shifted_words = [
        F.slice("w", offset + 1, num_shingles) for offset in range(shingle_words)
    ]
    shingles = texts.select(
        "doc_id",
        "content",
        inline_outer(arrays_zip(*shifted_words)).alias(*word_columns),
    )
    shingle_hashes = shingles.withColumn(
        "h", when(isnull("word0"), 0).otherwise(xxhash64(concat_ws(" ", *word_columns)))
    )

    # Pack two bit counters into each sum, one in each 32-bit half of a long.
    half = BITS // 2
    packed_sums = [
        expr(f"sum(shiftright(h, {bit}) & {2**half + 1}) AS s{bit}")
        for bit in range(half)
    ]
    bit_counts = [f"s{bit} & {2**half - 1}" for bit in range(half)] + [
        f"shiftright(s{bit}, {half})" for bit in range(half)
    ]
    majority_expr = " | ".join(
        f"if(2 * ({count}) > n, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    )
    counts_by_document = shingle_hashes.groupBy("doc_id", "content").agg(
        F.count("*").alias("n"), *packed_sums
    )
    return counts_by_document.selectExpr("doc_id", f"{majority_expr} AS fingerprint")


def links(distinct_fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges `a, b` that transitively connect all distinct `fingerprint`s at most `max_distance` bits apart.

    Among fingerprints that share a variant, any one within half of `max_distance` of the variant is within
    `max_distance` of all the others. Linking each to the smallest such fingerprint gives the same connected
    components as emitting every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must be 0 to {MAX_DISTANCE} bits; beyond that a ball has over 40,000 points"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(outer_radius + 1)
        for bits in combinations(range(BITS), num_flips)
    ]
    signed_literals = ", ".join(
        f"{mask - 2**BITS * (mask >> BITS - 1)}L" for mask in flip_masks
    )
    variants = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({signed_literals})) AS flips"
    ).selectExpr("fingerprint ^ flips AS variant", "flips")
    representative = F.min(
        expr(f"if(bit_count(flips) <= {inner_radius}, variant ^ flips, NULL)")
    ).over(Window.partitionBy("variant"))
    candidate_edges = variants.select(
        representative.alias("a"), expr("variant ^ flips AS b")
    ).filter("a <> b")
    return candidate_edges.distinct().filter(f"bit_count(a ^ b) <= {max_distance}")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id`, labelling each connected component with its minimum `doc_id`.

    Fingerprints are deduplicated before the search, so exact duplicates are processed once. Null and blank texts form
    one group. Rows with the same ID and text produce one row, and `component_id` is null only if every ID in the
    group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    nodes = distinct_fingerprints.selectExpr(
        "fingerprint AS node", "least IS NULL AS unnamed", "least"
    )
    representatives = with_component_representatives(
        nodes,
        connected_components(links(distinct_fingerprints, max_distance)),
        ["unnamed", "least"],
    )
    groups = representatives.selectExpr(
        "node AS fingerprint", "head.least AS component_id"
    )
    return lookup_join(fingerprints, groups, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )
