"""Validate the invoice loaders' assumptions and detect signs of incomplete exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from vetferry.functions.dates import parse_iso_date
from vetferry.functions.money import total
from vetferry.model import SOURCE_CLINIC_KEY, INVOICE_KEY, union_all
from vetferry.operators.ordered import with_running_aggregates, preceding_max
from vetferry.runtime.workspace import materialize

# Any number with up to this many digits fits in a bigint.
MAX_NUMBER_DIGITS = 18


def find_date_violations(invoices: DataFrame) -> DataFrame:
    """Return invoices whose date is null or not a valid yyyy-MM-dd date."""
    return invoices.filter(isnull(parse_iso_date("invoice_date"))).selectExpr(
        *INVOICE_KEY,
        "nvl2(invoice_date, 'invalid_date', 'missing_date') AS code",
        "invoice_date AS value",
    )


def find_sign_violations(charges: DataFrame) -> DataFrame:
    """Return charges with an ambiguous sign. Requires the invoice key and the raw `cents` and `is_credit` columns."""
    negative_amounts = charges.filter("cents < 0").selectExpr(
        *INVOICE_KEY, "'negative_cents' AS code", "CAST(cents AS STRING) AS value"
    )
    missing_flags = charges.filter("is_credit IS NULL").selectExpr(
        *INVOICE_KEY, "'missing_credit_flag' AS code"
    )
    return union_all([negative_amounts, missing_flags])


def check_archive(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Check, per archived clinic, that the archive predates the current feed and shares no IDs with it."""
    feeds = [
        archive.selectExpr(
            "clinic_id", "invoice_id", "true AS archived", "amount_cents"
        ),
        current.selectExpr("clinic_id", "invoice_id", "false AS archived"),
    ]
    ids = (
        union_all(feeds)
        .groupBy("clinic_id", "invoice_id")
        .agg(
            expr("min(archived) <> max(archived) AS in_both"),
            expr("sum(amount_cents) AS cents"),
        )
    )
    id_overlap = ids.filter("in_both").groupBy("clinic_id")
    id_overlap = id_overlap.agg(
        expr("count(*) AS shared_ids"), expr("sum(cents) AS shared_cents")
    )

    parsed_date = parse_iso_date("invoice_date")
    start_dates = current.groupBy("clinic_id").agg(
        F.min(parsed_date).alias("first_day")
    )
    daily_archive_counts = archive.groupBy(
        "clinic_id", parsed_date.alias("day")
    ).count()
    date_overlap = (
        daily_archive_counts.join(start_dates, "clinic_id", "left")
        .groupBy("clinic_id", "first_day")
        .agg(
            total("count").alias("archive_rows"),
            total("count", where="day >= first_day").alias("not_older"),
        )
    )
    return date_overlap.join(id_overlap, "clinic_id", "left").selectExpr(
        "clinic_id",
        "archive_rows",
        "nvl(shared_ids, 0) AS shared_ids",
        "nvl(shared_cents, 0) AS shared_cents",
        "CAST(first_day AS STRING) AS first_current_date",
        "not_older",
        "shared_ids IS NULL AND not_older = 0 AS passed",
    )


def find_number_gaps(invoices: DataFrame) -> DataFrame:
    """Return the ranges of missing numbers in each clinic's invoice series.

    An ID's number is its first sequence of digits, and its series is the preceding prefix. Numbers are packed into
    64-bit bitmaps before the shuffle, and only bitmaps that contain or border a gap are unpacked.
    """
    group_cols = [*SOURCE_CLINIC_KEY, "series"]
    parsed_ids = invoices.selectExpr(
        *SOURCE_CLINIC_KEY,
        "regexp_extract(invoice_id, '^[^0-9]*', 0) AS series",
        "regexp_extract(invoice_id, '[0-9]+', 0) AS digits",
    ).selectExpr(
        *group_cols,
        f"if(length(digits) BETWEEN 1 AND {MAX_NUMBER_DIGITS}, bigint(digits), NULL) AS number",
    )
    bitmaps = (
        parsed_ids.groupBy(*group_cols, expr("number & -64 AS base"))
        .agg(
            expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"),
            expr("max(number) AS last"),
        )
        .filter("bits IS NOT NULL")
    )
    with_previous = with_running_aggregates(
        materialize(bitmaps),
        group_cols,
        ["base"],
        {"last_before": preceding_max("last")},
    )
    unpacked = with_previous.filter("bits <> -1 OR last_before < base - 1").selectExpr(
        *group_cols,
        "last_before",
        "filter(sequence(base, last), n -> getbit(bits, int(n - base)) = 1) AS numbers",
    )
    adjacent_pairs = unpacked.selectExpr(
        *group_cols,
        "inline(arrays_zip(array_prepend(numbers, last_before), numbers)) AS (previous, number)",
    )
    return adjacent_pairs.filter("number - previous > 1").selectExpr(
        *group_cols,
        "previous + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - previous - 1 AS missing_count",
    )
