"""Validate an export's schema before reading any of its rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)


class SchemaMismatchError(ValueError):
    """Raised when schema validation fails. Holds sorted lists of all missing, mistyped and duplicate column names."""

    def __init__(
        self,
        table_name: str,
        missing: list[str],
        mistyped: dict[str, str],
        duplicates: list[str],
    ):
        self.missing = sorted(missing)
        self.mistyped = sorted(mistyped)
        self.repeated = sorted(duplicates)
        errors = [
            *(f"{name} is missing" for name in self.missing),
            *(f"{name} is {mistyped[name]}" for name in self.mistyped),
            *(f"{name} is repeated" for name in self.repeated),
        ]
        super().__init__(f"{table_name} does not fit its layout: {'; '.join(errors)}")


def _is_same_type(found: DataType, wanted: DataType) -> bool:
    return found.simpleString() == wanted.simpleString()


def _is_convertible(found: DataType, wanted: DataType) -> bool:
    if isinstance(wanted, StructType) and isinstance(found, StructType):
        return all(
            f.name in found.names
            and _is_convertible(found[f.name].dataType, f.dataType)
            for f in wanted
        )
    if isinstance(wanted, LongType):
        return isinstance(found, IntegralType)
    if isinstance(wanted, DecimalType):
        return isinstance(found, NumericType)
    return _is_same_type(found, wanted)


def validate_schema(
    df: DataFrame, expected_schema: StructType, table_name: str, exact: bool = True
) -> DataFrame:
    """Return `df` if it matches `expected_schema`, or raise a `SchemaMismatchError` listing every mismatch.

    Names are case-sensitive. Column order, extra columns and nullability are ignored. If `exact` is false, any
    integer type is accepted for a bigint, any numeric type for a decimal, and structs may have extra fields.
    """
    is_compatible = _is_same_type if exact else _is_convertible
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in expected_schema.names if name not in actual_types]
    mistyped = {
        field.name: f"{actual_types[field.name].simpleString()} instead of {field.dataType.simpleString()}"
        for field in expected_schema
        if field.name in actual_types
        and not is_compatible(actual_types[field.name], field.dataType)
    }
    duplicates = [name for name, count in Counter(df.columns).items() if count > 1]
    if missing or mistyped or duplicates:
        raise SchemaMismatchError(table_name, missing, mistyped, duplicates)
    return df
