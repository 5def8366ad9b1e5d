"""Check source IDs for problems that would be hidden once they are mapped to UUIDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from vetferry.functions.ids import encode_binary_id, with_stable_ids
from vetferry.functions.text import is_missing
from vetferry.model import SOURCE_CLINIC_KEY, Batch, Entity
from vetferry.operators.grouping import Step, apply_per_key, choose_partition_count
from vetferry.runtime.session import is_broadcastable
from vetferry.sources.records import with_common_keys

RECORD_KEY = ("entity", *SOURCE_CLINIC_KEY, "source_id")


def find_records_without_id(
    table_name: str, entity: Entity, df: DataFrame
) -> DataFrame:
    """Return one finding per exported row whose ID is null, empty or only spaces."""
    return df.filter(is_missing(entity.key)).select(
        lit(table_name).alias("table_name"),
        *map(
            expr,
            (*SOURCE_CLINIC_KEY, f"{entity.key} AS record_id", "'missing_id' AS code"),
        ),
    )


def summarize_duplicates(records: Batch) -> DataFrame:
    """Return row count, amount and distinct `variants` per duplicate ID. One variant means harmless exact duplicates."""
    df = records.stack(with_common_keys)
    variants = df.groupBy(*df.columns).agg(expr("count(*) AS copies"))
    return (
        variants.groupBy(*RECORD_KEY)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS variants"),
            expr("sum(amount_cents * copies) AS amount_cents"),
        )
        .filter("row_count > 1")
    )


def _distinct_keys(
    entity: Entity, df: DataFrame, transform: Step = lambda keys: keys
) -> DataFrame:
    """Deduplicate record keys. `transform` reuses the shuffle and may aggregate a source ID across clinics."""
    return apply_per_key(
        df.select(*SOURCE_CLINIC_KEY, entity.key),
        ["source", entity.key],
        lambda keys: transform(keys.distinct()),
    )


def build_crosswalk(records: Batch) -> DataFrame:
    """Return `entity, source, clinic_id, kind, source_id, id` for each distinct exported record."""

    def assign_stable_ids(entity: Entity, df: DataFrame) -> DataFrame:
        return with_stable_ids(
            _distinct_keys(entity, df), id=(entity.kind, entity.key)
        ).selectExpr(
            *SOURCE_CLINIC_KEY,
            f"'{entity.kind}' AS kind",
            f"{entity.key} AS source_id",
            "id",
        )

    return records.stack(assign_stable_ids)


def measure_id_reuse(records: Batch) -> DataFrame:
    """Count source IDs reused across clinics and the stable IDs assigned, per source and entity.

    Stable IDs are computed and counted rather than inferred, so a collision shows up as a lower count.
    """

    def count_clinics_per_id(entity: Entity, df: DataFrame) -> DataFrame:
        clinic_count = expr("count(*) AS clinics")
        return _distinct_keys(
            entity,
            df,
            lambda keys: keys.groupBy("source", entity.key).agg(clinic_count),
        )

    group_cols = ["source", "entity"]
    ids = build_crosswalk(records).select(
        *group_cols, encode_binary_id("id").alias("id")
    )
    if not is_broadcastable(ids):
        ids = ids.repartition(
            choose_partition_count(ids.sparkSession, records.stack().count()), "id"
        )
    reuse_counts = (
        records.stack(count_clinics_per_id)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS source_ids"),
            expr("count_if(clinics > 1) AS reused_ids"),
            expr("max(clinics) AS max_clinics"),
        )
    )
    return reuse_counts.join(
        ids.groupBy(*group_cols).agg(expr("count(DISTINCT id) AS stable_ids")),
        group_cols,
    )
