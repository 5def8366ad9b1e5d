"""The target store: clients, pets, invoices and payments under one root, each partitioned by clinic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vetferry.model import ENTITIES, INVOICE_ORIGIN, INVOICES, Batch, Entity
from vetferry.runtime import files
from vetferry.runtime.session import run_concurrently
from vetferry.runtime.workspace import create_temp_dir
from vetferry.sinks.table import PartitionedTable, read_table, create_safe_writer
from vetferry.sources.records import for_clinics, require_clinic
from vetferry.sources.schema_check import validate_schema

RECORD_COLUMNS = (
    "entity",
    "id",
    "source",
    "clinic_id",
    "source_id",
    "client_id",
    "invoice_id",
    "name",
    "vet_name",
    "amount_cents",
    "invoice_date",
)


class TargetStore:
    """Reads and writes the target tables. Publishing overwrites whole clinic partitions, regardless of source.

    Writes are not atomic across the four tables; rerun an interrupted publish to recover. If `root` is omitted,
    the store uses a new temporary directory in the shared workspace, which is useful for dry runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        if root is not None and not (isinstance(root, str) and root.strip("/ ")):
            raise ValueError(f"An output root must name a folder, not {root!r}")
        self.spark = spark
        self.root = root.rstrip("/") if root else create_temp_dir(spark, "store").path

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> TargetStore:
        """Open an existing store. Raise if `root` is missing, so a typo is not mistaken for a valid empty store."""
        store = cls(spark, root)
        if not files.exists(spark, store.root):
            raise FileNotFoundError(f"There is no store at {root}")
        return store

    def table(self, entity: Entity) -> PartitionedTable:
        schema = (
            StructType([*entity.schema, *INVOICE_ORIGIN])
            if entity is INVOICES
            else entity.schema
        )
        return PartitionedTable(self.spark, f"{self.root}/{entity.name}", schema)

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity's table, selecting only the columns of the target schema."""
        return self.table(entity).read().selectExpr(*entity.schema.names)

    def read_batch(self) -> Batch:
        return Batch(*map(self.read, ENTITIES))

    def read_records(self) -> DataFrame:
        """Return the union of all four tables, with an `entity` column identifying each row's table."""
        return self.read_batch().stack().selectExpr(*RECORD_COLUMNS)

    def read_invoice_origins(self) -> DataFrame:
        """Return each invoice with the timestamp of the re-export it came from, if any."""
        output_columns = (
            "id",
            "clinic_id",
            "source_id",
            "amount_cents",
            "invoice_date",
            "exported_at",
        )
        return self.table(INVOICES).read().selectExpr(*output_columns)

    def publish_table(
        self, entity: Entity, df: DataFrame, clinic: str | None = None
    ) -> None:
        """Overwrite the clinic partitions present in `df`, optionally restricted to `clinic`."""
        validate_schema(df, entity.schema, entity.name)
        if clinic is None:
            self.table(entity).replace(df)
        else:
            self.table(entity).replace_partition(require_clinic(clinic), df)

    def publish(
        self, batch: Batch, clinic: str | None = None, clear_empty: bool = False
    ) -> None:
        """Publish the four tables, parents first, so that a failed write leaves no new orphaned records.

        Publishing is idempotent. If the batch has no rows for `clinic` in a table, the existing partition is
        retained unless `clear_empty` is set.
        """
        if clear_empty:
            require_clinic(clinic)
        for entity, df in batch.items():
            if clear_empty and for_clinics(df, clinic).isEmpty():
                self.table(entity).clear_partition(clinic)
            else:
                self.publish_table(entity, df, clinic)

    def publish_in_order(
        self, batch: Batch, clinic: str | None, run_id: str
    ) -> Iterator[str]:
        """Publish one table per iteration, parents first, and yield its name.

        Completed tables are checkpointed under `run_id`, so retrying an interrupted call writes only the rest.
        """
        if not run_id:
            raise ValueError("A resumable publish needs a run ID")
        scope = (
            "all"
            if clinic is None
            else f"clinic-{quote(require_clinic(clinic), safe='')}"
        )
        checkpoint_dir = f"{self.root}/_runs/run-{quote(run_id, safe='')}/{scope}"
        for entity, df in batch.items():
            if not files.exists(self.spark, f"{checkpoint_dir}/{entity.name}"):
                self.publish_table(entity, df, clinic)
                files.write_text(self.spark, f"{checkpoint_dir}/{entity.name}", "")
                yield entity.name

    def withdraw(self, clinic: str) -> None:
        """Delete a clinic's rows from all tables, children first. This is a no-op if the clinic is absent."""
        require_clinic(clinic)
        for entity in reversed(ENTITIES):
            self.table(entity).clear_partition(clinic)

    def file_reports(self, source: str, reports: Mapping[str, DataFrame]) -> None:
        """Write a run's full reports, overwriting the source's previous ones. Each has only a few rows per clinic."""

        def write_report(name: str, df: DataFrame) -> None:
            df.coalesce(1).write.mode("overwrite").parquet(
                self._report_path(source, name)
            )

        run_concurrently(
            self.spark, *(partial(write_report, *report) for report in reports.items())
        )
        files.write_text(
            self.spark, self._report_path(source, "_filed"), "\n".join(reports)
        )

    def read_reports(self, source: str) -> dict[str, DataFrame]:
        """Return the reports from a source's last completed run, keyed by name."""
        names = files.read_text(self.spark, self._report_path(source, "_filed")).split()
        return {
            name: self.spark.read.parquet(self._report_path(source, name))
            for name in names
        }

    def write_side_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a job's side output, such as a quarantine table, and read it back."""
        df.write.mode("overwrite").parquet(self._side_path(name))
        return self.read_side_table(name, df.schema)

    def append_to_side_table(self, name: str, df: DataFrame) -> None:
        create_safe_writer(df, "append").parquet(self._side_path(name))

    def read_side_table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self._side_path(name), schema)

    def _report_path(self, source: str, name: str) -> str:
        return f"{self.root}/_reports/source-{quote(source, safe='')}/{name}"

    def _side_path(self, name: str) -> str:
        if not name.isidentifier() or name.startswith("_") or name in Batch._fields:
            raise ValueError(f"{name!r} cannot be the name of a side table")
        return f"{self.root}/{name}"
