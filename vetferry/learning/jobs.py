"""Jobs that fit a model and score the exports with it. They do not modify the migrated data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vetferry.learning.amounts import flag_unusual_amounts
from vetferry.learning.vet_suggestions import suggest_vets
from vetferry.learning.volume import fit_volume_trend
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import ARCHIVE, FEED_TABLES, FEEDS, load_invoices


def clinic_volume_trend(spark: SparkSession, export_dir: str) -> DataFrame:
    """Fit a trend to each clinic's monthly invoice volume to help detect months missing from an export."""
    live_feeds = [feed for feed in FEEDS if feed is not ARCHIVE]
    return fit_volume_trend(
        load_invoices(Exports.in_folder(spark, export_dir), live_feeds)
    )


def amount_anomaly_model(
    spark: SparkSession, export_dir: str, since: str = "2024-01-01"
) -> DataFrame:
    """Fit a model on historical amounts and flag recent invoices with likely unit or data entry errors."""
    return flag_unusual_amounts(
        load_invoices(Exports.in_folder(spark, export_dir)), date.fromisoformat(since)
    )


def suggest_missing_vets(
    spark: SparkSession, export_dir: str, holdout_from: str = "2024-01-01"
) -> DataFrame:
    """Suggest a vet for invoices that lack one, based on each client's visit history."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, "vet_versions")
    return suggest_vets(
        load_invoices(exports),
        exports.table("vet_versions"),
        date.fromisoformat(holdout_from),
    )
