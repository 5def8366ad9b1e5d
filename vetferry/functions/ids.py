"""Stable target IDs.

An ID is the version-3 UUID, without namespace, of source, clinic, kind and exported ID, each encoded as
`<length>:<value>`. It depends only on these values, so it is deterministic across runs and a child record can
compute its parent's ID without a join. Length prefixes prevent collisions such as ('ab', 'c') and ('a', 'bc').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

_UUID_PATTERN = (
    "^" + "-".join(f"[0-9a-f]{{{digits}}}" for digits in (8, 4, 4, 4, 12)) + r"\z"
)


def _length_prefixed_sql(column: str) -> str:
    """Return SQL that prefixes a value with its length in UTF-16 code units, transcoding only non-ASCII text."""
    return f"""
        CASE WHEN {column} IS NULL THEN raise_error('{column} is null, so no stable ID can be assigned')
             WHEN octet_length({column}) = length({column}) THEN octet_length({column})
             ELSE octet_length(encode({column}, 'UTF-16BE')) div 2
        END, ':', {column}"""


def _digest_sql(kind_sql: str, column: str) -> str:
    """Return SQL for the MD5 hex digest cast to binary, on which `substr` is three times as fast as on strings.

    The digest is never null. Making it non-nullable stops Spark from recomputing it for a null check before a join.
    """
    source, clinic, exported_id = map(
        _length_prefixed_sql, ("source", "clinic_id", column)
    )
    return (
        f"binary(nvl(md5(concat({source}, {clinic}, {kind_sql}, {exported_id})), ''))"
    )


def _format_uuid_sql(digest: str) -> str:
    """Return SQL that formats a digest as a UUID.

    Hex digit 13 is set to the version, and the two high bits of digit 17 to the variant (RFC 4122).
    """
    variant_index = f"instr('0123456789abcdef', string(substr({digest}, 17, 1)))"
    return f"""string(concat(
        substr({digest}, 1, 8), binary('-'),
        substr({digest}, 9, 4), binary('-3'),
        substr({digest}, 14, 3), binary('-'),
        substr(binary('89ab89ab89ab89ab'), {variant_index}, 1), substr({digest}, 18, 3), binary('-'),
        substr({digest}, 21, 12)))"""


def with_stable_ids(rows: DataFrame, **ids: tuple[str, str]) -> DataFrame:
    """Add or replace ID columns, each given as `name=(kind, column with the exported ID)`.

    `rows` must have `source` and `clinic_id`. A null key component fails the job with an error naming the column.
    """
    for kind, _ in ids.values():
        if not (kind.isascii() and kind.isidentifier()):
            raise ValueError(f"A kind is a plain word such as 'invoice', not {kind!r}")
    # Use two projections so each digest is computed once, even though UUID formatting takes six substrings of it.
    digests = {
        name: expr(_digest_sql(f"'{len(kind)}:{kind}'", column))
        for name, (kind, column) in ids.items()
    }
    return rows.withColumns(digests).withColumns(
        {name: expr(_format_uuid_sql(name)) for name in ids}
    )


def with_stable_id_by_kind(rows: DataFrame, column: str) -> DataFrame:
    """Replace the exported IDs in a column with stable IDs, using each row's `kind` value."""
    digests = rows.withColumn(
        column, expr(_digest_sql(_length_prefixed_sql("kind"), column))
    )
    return digests.withColumn(column, expr(_format_uuid_sql(column)))


def encode_binary_id(column: str) -> Column:
    """Encode an ID as binary without collisions: 16 bytes for a lowercase UUID, more than 16 for anything else."""
    padded_id = concat(col(column).cast("binary"), lit(bytes(17)))
    return when(
        col(column).rlike(_UUID_PATTERN), expr(f"unhex(replace({column}, '-'))")
    ).otherwise(padded_id)
