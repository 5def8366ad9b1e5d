"""Multiset operators for DataFrames with heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vetferry.operators.skew import get_rows_per_slice


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`. Large counts are split across tasks."""
    spark = df.sparkSession
    rows_per_slice = get_rows_per_slice(spark)
    output_cols = [name for name in df.columns if name != count_col]
    return (
        df.filter(f"{count_col} > 0")
        .withColumn(
            "_done", expr(f"explode(sequence(0L, {count_col} - 1, {rows_per_slice}L))")
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *output_cols, "_done"
        )
        .withColumn(
            "_copy",
            expr(
                f"explode(sequence(1L, least({rows_per_slice}L, {count_col} - _done)))"
            ),
        )
        .select(*output_cols)
    )


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute `left EXCEPT ALL right` by column name, without generating all copies of a row in one task."""
    signed_counts = left.withColumn("_copies", lit(1)).unionByName(
        right.withColumn("_copies", lit(-1))
    )
    return repeat_rows(
        signed_counts.groupBy(*left.columns).agg(F.sum("_copies").alias("_copies")),
        "_copies",
    )
