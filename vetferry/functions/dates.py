"""Date parsing. Dates are migrated as strings and parsed only where a report needs date values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_iso_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd string. Return null unless it is a valid date in year 0001 or later."""
    return expr(f"""CASE WHEN octet_length({column}) = 10 AND {column} >= '0001'
                  AND {column} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                 THEN try_cast({column} AS DATE) END""")
