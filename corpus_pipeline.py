"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns. Any model or statistic a stage needs is fitted on that stage's own input.

All stages return an empty result for empty input, process long texts without truncation, and are unaffected by extra
columns, regardless of their names or null values. Duplicate rows are processed identically, except that the two
deduplication stages keep only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from vetferry.llm.corpus import filter_documents_by_id, read_table
from vetferry.llm.exact_dedup import find_duplicate_groups
from vetferry.llm.jobs import pack_with_checksums, with_predicted_languages
from vetferry.llm.sanitising import sanitise
from vetferry.llm.simhash import find_near_duplicate_groups
from vetferry.runtime.workspace import materialize, scratch_tables


def _nest_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `text` and `required_cols`, nesting passthrough columns in a `row` struct to avoid name collisions."""
    return docs.select(
        "text", *required_cols, struct("*").withField("text", lit("")).alias("row")
    )


def _restore_columns(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def drop_unclear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or tie between two languages. Drops all rows if none is labelled."""
    return _restore_columns(
        with_predicted_languages(
            _nest_passthrough_columns(docs, "doc_id", "lang")
        ).filter("NOT rejected")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ID. Null text is treated as empty."""
    return filter_documents_by_id(docs, find_duplicate_groups(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each SimHash near-duplicate group. Null and blank texts form a single group."""
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return filter_documents_by_id(docs, groups.filter("doc_id <=> component_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask contact details and the terms that disclose them. Keeps all rows and updates `n_chars` for masked texts."""
    sanitised_df = sanitise(_nest_passthrough_columns(docs, "doc_id"))
    row = col("row")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        )
    return _restore_columns(sanitised_df.withColumn("row", row))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token IDs per training sequence segment. A null or empty text yields only an EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", drop_unclear_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents", "doc_id")
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in cleaning_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))
