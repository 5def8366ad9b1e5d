"""Invoice amount prediction and anomaly detection.

The model is a random-effects fit of log amounts. Each client's mean is shrunk towards the clinic mean, more
strongly for clients with fewer invoices. The shrinkage strength is estimated from the data as the ratio of
within-client to between-client variance.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log

from vetferry.functions.dates import parse_iso_date
from vetferry.model import SOURCE_CLINIC_KEY, CLIENT_KEY, INVOICE_KEY
from vetferry.operators.joins import lookup_join
from vetferry.runtime.workspace import materialize, materialize_small_result

# Far outside the normal variation in amounts, but well below the 100x error caused by a unit mix-up.
ANOMALY_FACTOR = 30

# Prior weight of the global mean in each clinic's estimate, as an equivalent number of clients.
_CLINIC_PRIOR_CLIENTS = 2
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class AmountModel:
    """Mean log amounts per client and clinic, with the clinic prior's weight as an equivalent invoice count."""

    clients: DataFrame
    clinics: DataFrame
    overall_level: float
    prior_invoices: float

    @classmethod
    def fit(cls, history: DataFrame) -> AmountModel:
        """Fit the model on invoices with positive amounts. Only one aggregate row is collected to the driver."""
        client_stats = materialize(
            history.withColumn("y", log("amount_cents"))
            .groupBy(*CLIENT_KEY)
            .agg(
                *map(
                    expr,
                    (
                        "count(*) AS n",
                        "avg(y) AS client_mean",
                        "var_pop(y) * count(*) AS within",
                    ),
                )
            )
        )
        moments = (
            "count(*) AS clients",
            "avg(client_mean) AS clinic_mean",
            "var_pop(client_mean) * count(*) AS across",
            "sum(within) AS within",
            "sum(n - 1) AS repeats",
            "sum(1 / n) AS noise",
        )
        clinic_stats = materialize_small_result(
            client_stats.groupBy(*SOURCE_CLINIC_KEY).agg(*map(expr, moments))
        )
        global_mean, within_var, client_mean_var, mean_inverse_count = (
            clinic_stats.selectExpr(
                "nvl(sum(clinic_mean * clients) / sum(clients), 0)",
                "nvl(try_divide(sum(within), sum(repeats)), 0)",
                "nvl(try_divide(sum(across), sum(clients - 1)), 0)",
                "nvl(sum(noise) / sum(clients), 0)",
            ).first()
        )
        between_var = max(
            client_mean_var - within_var * mean_inverse_count, _MIN_VARIANCE
        )
        weight = col("clients") / (col("clients") + _CLINIC_PRIOR_CLIENTS)
        clinic_means = clinic_stats.select(
            *SOURCE_CLINIC_KEY,
            (global_mean + weight * (col("clinic_mean") - global_mean)).alias("level"),
        )
        return cls(
            client_stats.drop("within"),
            clinic_means,
            global_mean,
            within_var / between_var,
        )

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add `expected_cents`. Unseen clients fall back to the clinic mean, unseen clinics to the global mean."""
        joined = lookup_join(
            lookup_join(invoices, self.clinics, SOURCE_CLINIC_KEY),
            self.clients,
            CLIENT_KEY,
            skew_like=invoices,
        )
        baseline = f"nvl(level, {self.overall_level}D)"
        client_effect = (
            f"nvl((client_mean - level) * n / (n + {self.prior_invoices}D), 0)"
        )
        return joined.selectExpr(
            *invoices.columns, f"exp({baseline} + {client_effect}) AS expected_cents"
        )


def flag_unusual_amounts(invoices: DataFrame, since: date) -> DataFrame:
    """Score positive invoices dated on or after `since` with a model trained on earlier ones."""
    positive_invoices = invoices.filter("amount_cents > 0").withColumn(
        "day", parse_iso_date("invoice_date")
    )
    model = AmountModel.fit(positive_invoices.filter(col("day") < since))
    too_large = f"amount_cents >= expected_cents * {ANOMALY_FACTOR}"
    too_small = f"amount_cents <= expected_cents / {ANOMALY_FACTOR}"
    return model.predict(positive_invoices.filter(col("day") >= since)).selectExpr(
        *INVOICE_KEY,
        "client_id",
        "invoice_date",
        "amount_cents",
        "expected_cents",
        f"{too_large} OR {too_small} AS suspect",
    )
