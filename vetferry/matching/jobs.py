"""Jobs that detect duplicate clients and invoices. They suggest merges but do not apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetferry.matching.households import assign_households
from vetferry.matching.linkage import build_merge_map, score_client_pairs
from vetferry.matching.names import find_double_billing, find_near_duplicate_names
from vetferry.model import CLIENTS, PETS
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import FEED_TABLES, load_invoices
from vetferry.sources.records import load_records, load_staged, staged_table


def client_households(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group a clinic's client records into households, linked transitively by shared names and pets."""
    exports = Exports.in_folder(spark, export_dir).open(
        staged_table(CLIENTS), staged_table(PETS)
    )
    return assign_households(load_staged(exports, CLIENTS), load_staged(exports, PETS))


def near_duplicate_client_names(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find client names within a clinic that have an edit distance of one."""
    return find_near_duplicate_names(
        load_staged(Exports.in_folder(spark, export_dir), CLIENTS)
    )


def cross_source_double_billing(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find invoices entered in two of a clinic's source systems, which would be double-counted after consolidation."""
    exports = Exports.in_folder(spark, export_dir).open(
        *FEED_TABLES, staged_table(CLIENTS)
    )
    return find_double_billing(load_invoices(exports), load_staged(exports, CLIENTS))


def learned_client_matching(spark: SparkSession, export_dir: str) -> DataFrame:
    """Score cross-source client pairs with a record linkage model fitted on names, pets and billing."""
    return score_client_pairs(load_records(Exports.in_folder(spark, export_dir)))


def client_merge_map(
    spark: SparkSession, export_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Map stable client IDs that belong to the same person to the ID that should survive a merge."""
    return build_merge_map(
        load_records(Exports.in_folder(spark, export_dir)), min_probability
    )
