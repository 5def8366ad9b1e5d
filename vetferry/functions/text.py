"""String helpers for IDs and names. "Space" always means U+0020; tabs and no-break spaces are preserved."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index


def is_missing(column: str) -> Column:
    """Check whether a value is null, empty or only spaces."""
    return expr(f"{column} IS NULL OR trim({column}) = ''")


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Like `Column.isin`, but with one JVM call instead of several per value. Hex literals avoid escaping."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"{column} IN ({literals})" if literals else "false")


def normalize_id(column: str) -> Column:
    """Trim an ID and uppercase its ASCII letters."""
    return expr(f"""trim(if(octet_length({column}) = length({column}), upper({column}),
                    translate({column}, '{ascii_lowercase}', '{ascii_uppercase}')))""")


def normalize_name(column: str) -> Column:
    """Trim and lowercase a name and collapse repeated spaces. Return null if it is blank."""
    return expr(
        f"if(trim({column}) = '', NULL, regexp_replace(lower(trim({column})), ' {{2,}}', ' '))"
    )


def given_name(column: str) -> Column:
    """Return the first word of a normalized name."""
    return substring_index(column, " ", 1)


def family_name(column: str) -> Column:
    """Return the last word of a normalized name."""
    return substring_index(column, " ", -1)
