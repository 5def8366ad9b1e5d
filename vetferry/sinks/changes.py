"""A merge-on-read table that a stream updates by writing only each batch's changes. Supports one writer at a time.

The table consists of a base snapshot and later delta batches. Once the deltas cost more to read than the base, they
are compacted into a new base, which keeps total write volume proportional to the changes. Directories are reused in
rotation, and a small manifest tracks which are active.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructType

from vetferry.model import BIGINT, columns
from vetferry.operators.joins import lookup_join
from vetferry.runtime import files

MIN_BATCHES_TO_FOLD = 16

# Every read opens one directory per batch, and each open costs about as much as reading this many rows.
ROWS_PER_FOLDER = 100_000

_METADATA_SCHEMA = columns(_batch=BIGINT, _adds=BooleanType(), _removes=BooleanType())


@dataclass(frozen=True, order=True)
class _Manifest:
    commits: int = 0
    last_batch: int = -1
    folds: int = 0
    base_rows: int = 0
    batches: int = 0
    batch_rows: int = 0


@dataclass(frozen=True)
class MutableTable:
    """A merge-on-read table with the given `schema`. Values of `keys` need not be unique but must not be null."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return self._resolve(self._manifest()).select(*self.schema.names)

    def apply(
        self,
        changes: DataFrame,
        batch_id: int,
        adds: str = "true",
        removes: str = "true",
    ) -> None:
        """Commit one batch atomically. Already committed batches are skipped, so replays are idempotent.

        A row matching the SQL condition `removes` deletes all rows with the same keys from earlier batches, and a row
        matching `adds` is inserted. By default every row does both, which is an upsert.
        """
        previous = self._manifest()
        delta = changes.selectExpr(
            *self.schema.names,
            f"{batch_id}L AS _batch",
            f"{adds} AS _adds",
            f"{removes} AS _removes",
        )
        if batch_id <= previous.last_batch or not (
            row_count := self._write(delta, self._batch_path(previous.batches))
        ):
            return
        updated = replace(
            previous,
            commits=previous.commits + 1,
            last_batch=batch_id,
            batches=previous.batches + 1,
            batch_rows=previous.batch_rows + row_count + ROWS_PER_FOLDER,
        )
        if (
            updated.batches >= MIN_BATCHES_TO_FOLD
            and updated.batch_rows > updated.base_rows
        ):
            compacted = self._resolve(updated).withColumn("_removes", lit(False))
            updated = _Manifest(
                updated.commits,
                batch_id,
                updated.folds + 1,
                self._write(compacted, self._base_path(updated.folds + 1)),
            )
        files.write_text(
            self.spark,
            self._manifest_path(updated.commits),
            json.dumps(asdict(updated)) + "\n",
        )

    def _manifest(self) -> _Manifest:
        """Load the newer of the two alternating manifest files, ignoring partially written ones."""
        contents = (
            files.read_text(self.spark, self._manifest_path(commits))
            for commits in (0, 1)
        )
        return max(
            (_Manifest(**json.loads(text)) for text in contents if text.endswith("\n")),
            default=_Manifest(),
        )

    def _resolve(self, manifest: _Manifest) -> DataFrame:
        batch_paths = [self._batch_path(number) for number in range(manifest.batches)]
        base_paths = [self._base_path(manifest.folds)] if manifest.folds else []
        deletes = (
            self._open(*batch_paths)
            .filter("_removes")
            .groupBy(*self.keys)
            .agg(F.max("_batch").alias("_removed"))
        )
        joined = lookup_join(
            self._open(*base_paths, *batch_paths).filter("_adds"), deletes, self.keys
        )
        return joined.filter("_removed IS NULL OR _batch >= _removed").drop("_removed")

    def _open(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, *_METADATA_SCHEMA])
        ).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> int:
        rows.write.mode("overwrite").parquet(path)
        return self._open(path).count()

    def _manifest_path(self, commits: int) -> str:
        return f"{self.path}/_manifest-{commits % 2}"

    def _base_path(self, compaction_count: int) -> str:
        return f"{self.path}/base-{compaction_count % 2}"

    def _batch_path(self, number: int) -> str:
        return f"{self.path}/changes-{number}"
