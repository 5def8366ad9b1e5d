"""An exact self-join on edit distance one.

Two strings are one edit apart if deleting the same position from both makes them equal, or if deleting a
position from one gives the other. Each string is therefore indexed by the hashes of its single-character deletions
and compared only with near-identical strings. Shuffle size is proportional to the total length of the strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from vetferry.runtime.workspace import materialize

# Positions are processed in blocks, so the rest of a long string is hashed once per block, not per position.
BLOCK_SIZE = 64


def _build_deletion_signatures(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return `_id, _position, _signature` for each deletion. Position 0 represents the unmodified string."""
    blocks = df.selectExpr(
        "*", f"explode(sequence(0, length({text_col}), {BLOCK_SIZE})) AS _start"
    ).selectExpr(
        "_id",
        "_start",
        f"xxhash64({', '.join([*group_cols, f'left({text_col}, _start)'])}) AS _before",
        f"substr({text_col}, _start + 1, {BLOCK_SIZE}) AS _block",
        f"xxhash64(substr({text_col}, _start + {BLOCK_SIZE + 1})) AS _after",
        f"xxhash64(substr({text_col}, _start + {BLOCK_SIZE})) AS _after_short_block",
    )
    return blocks.selectExpr(
        "*", "explode(sequence(0, length(_block))) AS _offset"
    ).selectExpr(
        "_id",
        "if(_offset = 0, 0, _start + _offset) AS _position",
        f"""if(_offset = 0,
               xxhash64(_before, left(_block, {BLOCK_SIZE - 1}), _after_short_block),
               xxhash64(_before, overlay(_block, '', _offset, 1), _after)) AS _signature""",
    )


def find_one_edit_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find pairs of rows within a group whose `text_col` differs by one inserted, deleted or replaced code point.

    `df` must be unique on `group_cols` and `text_col`. Each pair is returned as structs `a` and `b`, where the text
    of `a` sorts first.
    """
    indexed_df = materialize(df.withColumn("_id", monotonically_increasing_id()))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark's size estimate ignores the explode, so hint a sort-merge join to avoid broadcasting the signatures.
    signatures = _build_deletion_signatures(
        indexed_df.repartition(num_partitions, "_id"), group_cols, text_col
    ).hint("merge")
    candidates = (
        signatures.alias("x")
        .join(signatures.alias("y"), "_signature")
        .filter(
            "x._id < y._id AND (x._position = y._position OR x._position = 0 OR y._position = 0)"
        )
        .groupBy(expr("x._id AS _x_id"), expr("y._id AS _y_id"))
        .agg(expr("min(greatest(x._position, y._position)) AS _edit"))
    )

    # Hashes can collide, so verify each edit against the strings. `levenshtein` would take quadratic time.
    def build_deletion_expr(col: str, other_col: str) -> str:
        return f"if(length({col}) < length({other_col}), {col}, overlay({col}, '', _edit, 1))"

    x, y = f"x.{text_col}", f"y.{text_col}"
    conditions = [
        f"{build_deletion_expr(x, y)} = {build_deletion_expr(y, x)}",
        *(f"x.{key} <=> y.{key}" for key in group_cols),
    ]
    row_structs = indexed_df.select("_id", struct(*df.columns))
    return (
        candidates.join(row_structs.toDF("_x_id", "x"), "_x_id")
        .join(row_structs.toDF("_y_id", "y"), "_y_id")
        .filter(" AND ".join(conditions))
        .selectExpr(f"if({x} < {y}, x, y) AS a", f"if({x} < {y}, y, x) AS b")
    )
