"""Data profiling of the exports before migration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from vetferry.functions.money import total
from vetferry.model import union_all
from vetferry.operators.ranking import top_n_per_group
from vetferry.runtime.session import local_frame


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column for nulls, blanks, exact cardinality and maximum length, in one scan per table."""
    group_keys = ("table_name", "column_name")
    text_columns = {
        table: [name for name, dtype in df.dtypes if dtype == "string"]
        for table, df in tables.items()
    }
    unpivoted = union_all(
        tables[table].unpivot(
            [lit(table).alias("table_name")], names, "column_name", "value"
        )
        for table, names in text_columns.items()
    )
    frequencies = unpivoted.groupBy(*group_keys, "value").agg(expr("count(*) AS times"))
    # Keeps the columns of an empty table in the result.
    expected_columns = local_frame(
        unpivoted.sparkSession,
        [(table, name) for table, names in text_columns.items() for name in names],
        "table_name STRING, column_name STRING",
    )
    return (
        union_all([frequencies, expected_columns])
        .groupBy(*group_keys)
        .agg(
            total("times").alias("row_count"),
            total("times", where="value IS NULL").alias("null_count"),
            total("times", where="trim(value) = ''").alias("blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
        )
    )


def profile_key_skew(invoices: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """Return the most frequent values and their share of rows per source and key column. Null counts as a value."""
    group_keys = ["source", "key_name"]
    # Use `stack` because with `unpivot` Spark would not reuse the shuffle between the totals and the top values.
    stack_args = ", ".join(f"'{key}', {key}" for key in keys)
    unpivoted = invoices.selectExpr(
        "source", f"stack({len(keys)}, {stack_args}) AS (key_name, key_value)"
    )
    counts = unpivoted.groupBy(*group_keys, "key_value").agg(
        expr("count(*) AS row_count")
    )
    totals = counts.groupBy(*group_keys).agg(
        expr("sum(row_count) AS all_rows"), expr("count(*) AS value_count")
    )
    top_values = top_n_per_group(
        counts, group_keys, [desc("row_count"), "key_value"], top
    )
    return top_values.join(totals, group_keys).selectExpr(
        *group_keys,
        "position",
        "key_value",
        "row_count",
        "row_count / all_rows AS share",
        "value_count",
    )
