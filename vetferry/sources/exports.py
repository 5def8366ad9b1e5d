"""The input layer: look up exports by name, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vetferry.runtime import files
from vetferry.runtime.session import run_concurrently
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.sources.schema_check import validate_schema


class MissingExportError(LookupError):
    """Raised when a requested export does not exist."""


class Exports:
    """A set of named tables. Each is opened once, so all steps of a run see the same files."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame | None]):
        self.spark = spark
        self._find = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Exports:
        """Read exports from Parquet files or directories at `<folder>/<name>.parquet`."""

        def load_export(name: str) -> DataFrame | None:
            path = f"{folder}/{name}.parquet"
            return spark.read.parquet(path) if files.exists(spark, path) else None

        return cls(spark, load_export)

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> Exports:
        """Read exports from catalog tables or views named `<namespace>.<name>`."""

        def load_export(name: str) -> DataFrame | None:
            table = f"{namespace}.{name}"
            return spark.table(table) if spark.catalog.tableExists(table) else None

        return cls(spark, load_export)

    @classmethod
    def of_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> Exports:
        """Wrap existing DataFrames, keyed by export name."""
        return cls(spark, dataframes.get)

    def open(self, *names: str) -> Exports:
        """List the files and read the schemas of several tables concurrently, rather than lazily on first use."""
        unopened = [name for name in dict.fromkeys(names) if name not in self._opened]
        loaded = dict(
            zip(
                unopened,
                run_concurrently(
                    self.spark, *(partial(self._find, name) for name in unopened)
                ),
            )
        )
        missing = [name for name, df in loaded.items() if df is None]
        if missing:
            raise MissingExportError(f"No export is called {', '.join(missing)}")
        self._opened.update(loaded)
        return self

    def check(self, *names: str) -> Exports:
        """Open several tables and validate their schemas, so that a job fails before it writes anything."""
        self.open(*names)
        for name in names:
            self.table(name)
        return self

    def unchecked(self, name: str) -> DataFrame:
        """Return the table without schema validation."""
        return self.open(name)._opened[name]

    def table(self, name: str) -> DataFrame:
        """Return the table after validating that it is compatible with its declared schema, if any."""
        return validate_schema(
            self.unchecked(name),
            EXPORT_SCHEMAS.get(name, StructType()),
            name,
            exact=False,
        )

    def exactly(self, name: str, schema: StructType) -> DataFrame:
        """Return the table after validating that it has every column of `schema` with exactly the same type."""
        return validate_schema(self.unchecked(name), schema, name)
