"""Record matching based on client names alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.functions.text import normalize_name
from vetferry.model import CLIENT_KEY
from vetferry.operators.edits import find_one_edit_pairs
from vetferry.operators.joins import lookup_join

# Shared account for over-the-counter sales. It does not identify a single person.
WALK_IN_CLIENT_ID = "WALKIN"


def select_normalized_names(df: DataFrame) -> DataFrame:
    """Select the client key and normalized `name` from exported clients or pets."""
    return df.select(*CLIENT_KEY, normalize_name("name").alias("name"))


def deduplicate_client_names(clients: DataFrame) -> DataFrame:
    """Return the minimum normalized name per client, so that duplicate client rows cannot fan out a join.

    Walk-in accounts and clients without a name are excluded.
    """
    client_names = select_normalized_names(
        clients.filter(f"client_id <> '{WALK_IN_CLIENT_ID}'")
    )
    return (
        client_names.groupBy(*CLIENT_KEY)
        .agg(expr("min(name) AS name"))
        .filter("name IS NOT NULL")
    )


def find_near_duplicate_names(clients: DataFrame) -> DataFrame:
    """Find pairs of normalized names at edit distance one within a clinic, with the client count for each name."""
    client_names = (
        select_normalized_names(clients).filter("name IS NOT NULL").distinct()
    )
    name_counts = client_names.groupBy("clinic_id", "name").agg(
        expr("count(*) AS clients")
    )
    return find_one_edit_pairs(name_counts, ["clinic_id"], "name").selectExpr(
        "a.clinic_id",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.clients AS clients_a",
        "b.clients AS clients_b",
    )


def find_double_billing(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Find combinations of client name, date and amount that appear in more than one of a clinic's source systems."""
    eligible_invoices = invoices.filter(
        f"client_id <> '{WALK_IN_CLIENT_ID}' AND invoice_date IS NOT NULL AND amount_cents <> 0"
    )
    client_names = deduplicate_client_names(clients).withColumnRenamed(
        "name", "client_name"
    )
    match_keys = ("clinic_id", "client_name", "invoice_date", "amount_cents")
    return (
        lookup_join(eligible_invoices, client_names, CLIENT_KEY, "inner")
        .groupBy(*match_keys)
        .agg(expr("collect_set(source) AS sources"), expr("count(*) AS invoice_count"))
        .filter("size(sources) > 1")
        .selectExpr(
            *match_keys,
            "array_join(sort_array(sources), ',') AS sources",
            "invoice_count",
        )
    )
