"""Reading, sampling and filtering tables of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from vetferry.operators.skew import coalesce_for_row_count
from vetferry.runtime.session import estimate_size_in_bytes
from vetferry.runtime.workspace import materialize

MAX_STRATA = 1000
MAX_SIEVE_WORDS = 2**21
_LEAST_TASK_BYTES = 2**18
_LEAST_SPLIT_BYTES = 2**22


def table_path(corpus_dir: str, name: str) -> str:
    return f"{corpus_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, corpus_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning by `partition_key` if it is too small for Spark to split across all cores."""
    df = spark.read.parquet(table_path(corpus_dir, name))
    size_bytes = estimate_size_in_bytes(df)
    cores = spark.sparkContext.defaultParallelism
    if 2 * _LEAST_TASK_BYTES <= size_bytes < cores * _LEAST_SPLIT_BYTES:
        return df.repartition(
            min(cores, size_bytes // _LEAST_TASK_BYTES), partition_key
        )
    return df


def sample_distinct(df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample the `size` distinct rows with the smallest hashes, overall or for each value of the column `per`.

    The sample depends only on row content, not on order, partitioning or duplicate counts. A first pass estimates
    the hash cutoff, so that only about twice the sample size is shuffled.
    """
    stratum = xxhash64(per) if per else lit(0).cast("long")
    hashed = df.withColumns(
        {"_stratum": stratum, "_draw": shiftrightunsigned(xxhash64(*df.columns), 1)}
    )
    counts = (
        hashed.groupBy("_stratum")
        .agg(approx_count_distinct("_draw"))
        .take(MAX_STRATA + 1)
    )
    if len(counts) > MAX_STRATA:
        raise ValueError(f"{per} has more than {MAX_STRATA} different values")

    def build_filter(cutoffs: list[tuple[int, int]]) -> str:
        return f"_draw <= map({', '.join(f'{key}L, {cutoff}L' for key, cutoff in cutoffs or [(0, 0)])})[_stratum]"

    oversample_cutoffs = [
        (key, min(2**63 - 1, 2**63 * (2 * size + 20) // max(count, 1)))
        for key, count in counts
    ]
    candidates = materialize(
        coalesce_for_row_count(
            hashed.filter(build_filter(oversample_cutoffs)).distinct(),
            2 * size * len(counts),
        )
    )
    exact_cutoff = array_max(F.slice(sort_array(collect_list("_draw")), 1, size))
    return candidates.filter(
        build_filter(candidates.groupBy("_stratum").agg(exact_cutoff).take(MAX_STRATA))
    ).select(*df.columns)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose `keys` are not in the materialized `keys_df` before a shuffle, with no false negatives.

    The Bloom filter uses one hash and is broadcast as at most `MAX_SIEVE_WORDS` 64-bit words. Its false positive
    rate keeps rising beyond about ten million keys.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    num_words = min(MAX_SIEVE_WORDS, 2 ** keys_df.count().bit_length())
    word_idx = expr(f"shiftright({hash_expr}, 6) & {num_words - 1}")
    bit_mask = expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bloom_filter = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_documents_by_id(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`, with all their columns.

    Rows with the same ID, including null, are kept or dropped together, then deduplicated by ID and text.
    The ID table grows with the corpus, so it is never broadcast.
    """
    join_key = struct("doc_id").alias("key")
    keyed = documents.select(join_key, struct("*").alias("document"))
    matched = keyed.join(
        ids_df.select(join_key).hint("shuffle_hash"), "key", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", xxhash64("document.text")).orderBy("key")
    )
    return (
        matched.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("document.*")
    )
