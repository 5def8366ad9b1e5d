"""Predict the treating vet for invoices that lack one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vetferry.functions.dates import parse_iso_date
from vetferry.model import CLIENT_KEY, INVOICE_KEY
from vetferry.operators.joins import lookup_join
from vetferry.operators.versions import max_per_key
from vetferry.runtime.workspace import materialize, materialize_small_result


def suggest_vets(
    invoices: DataFrame, vet_versions: DataFrame, holdout_from: date
) -> DataFrame:
    """Suggest a vet for every invoice outside the training set.

    The training set is the invoices before `holdout_from` that reference a listed vet. The remaining invoices with
    a listed vet are the 'holdout', on which the suggestions can be evaluated. All others are 'unlabelled'.

    The suggestion is the client's most frequent vet, with ties broken by the latest visit. Clients without
    training data fall back to the clinic's most frequent vet.
    """
    listed_vets = (
        vet_versions.select("vet_id").distinct().withColumn("labelled", lit(True))
    )
    is_before_holdout = f"nvl(invoice_date < '{holdout_from.isoformat()}', false)"

    history = invoices.filter(is_before_holdout)
    visit_stats = history.groupBy(*CLIENT_KEY, "vet_id").agg(
        expr("count(*) AS visits"),
        F.max(parse_iso_date("invoice_date")).alias("last_visit"),
    )
    labelled_visits = materialize(
        lookup_join(visit_stats, listed_vets, ["vet_id"], "inner", skew_like=history)
    )
    top_vet_by_client = max_per_key(
        labelled_visits, CLIENT_KEY, ["visits", "last_visit", "vet_id"]
    )
    top_vet_by_client = top_vet_by_client.selectExpr(
        *CLIENT_KEY, "vet_id AS client_vet"
    )
    clinic_visits = labelled_visits.groupBy("clinic_id", "vet_id").agg(
        expr("sum(visits) AS visits")
    )
    top_vet_by_clinic = clinic_visits.groupBy("clinic_id").agg(
        expr("min(struct(-visits, vet_id)).vet_id AS clinic_vet")
    )

    invoices_to_score = lookup_join(invoices, listed_vets, ["vet_id"]).filter(
        f"labelled IS NULL OR NOT {is_before_holdout}"
    )
    with_fallback = lookup_join(
        invoices_to_score,
        materialize_small_result(top_vet_by_clinic),
        ["clinic_id"],
        skew_like=invoices,
    )
    return lookup_join(
        with_fallback, top_vet_by_client, CLIENT_KEY, skew_like=invoices
    ).selectExpr(
        *INVOICE_KEY,
        "client_id",
        "invoice_date",
        "vet_id",
        "if(labelled, 'holdout', 'unlabelled') AS role",
        "nvl(client_vet, clinic_vet) AS suggested_vet_id",
    )
