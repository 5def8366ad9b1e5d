"""Exact deduplication as a stateful streaming query, using only native Spark operations.

For every digest seen, the state store holds one reference document: the ID and location (file and row) of the first
document with that digest. State is kept on disk in RocksDB and has no watermark, so it never expires. When a later
document has the same digest, both texts are fetched by location and compared byte for byte. A hash collision
therefore never produces a false duplicate, and no text is held in state.

Each micro-batch writes its own partition of the ledger. A replay overwrites that partition, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    lit,
    raise_error,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from vetferry.llm.corpus import apply_bloom_filter
from vetferry.llm.expressions import lower_ascii, to_valid_text
from vetferry.operators.joins import lookup_join
from vetferry.operators.skew import coalesce_for_row_count
from vetferry.runtime.files import exists
from vetferry.runtime.session import clone_session
from vetferry.runtime.workspace import create_temp_dir, materialize, scratch_tables

_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
_LEDGER_SCHEMA = "doc_id BIGINT, digest STRING, rival STRING"
_ROW_LOCATOR_COLUMNS = ("_metadata.file_path AS file", "_metadata.row_index AS row")
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(content: Column) -> Column:
    return sha2(content, 256)


@dataclass(frozen=True)
class DuplicateLedger:
    """Incrementally deduplicates the Parquet files at `source`, storing checkpoint and ledger in the shared `folder`.

    `source` is a file or directory with `doc_id` (long) and `text` columns. The files must not be moved or deleted,
    because the state references their rows. Texts are compared after `normalise`; null is treated as empty.
    """

    spark: SparkSession
    source: str
    folder: str
    normalise: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256

    def start(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes files added since the last run, then stops or, given an `interval`, polls."""
        # Copied files may keep an old modification time, and by default Spark skips files a week older than the newest.
        reader = (
            clone_session(self.spark, _ROCKSDB_STATE_CONFIG)
            .readStream.schema(_DOCUMENTS_SCHEMA)
            .option("maxFileAge", "36500d")
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        documents = reader.parquet(f"{parent}{slash}{{{name}}}").selectExpr(
            "doc_id", "text", *_ROW_LOCATOR_COLUMNS
        )

        # Both branches below reuse this shuffle, so each text is hashed only once.
        digest = self.digest(self.normalise(to_valid_text())).alias("digest")
        hashed = documents.select(
            digest, struct("doc_id", "file", "row").alias("place")
        ).repartition("place")
        new_docs = hashed.select("digest", "place.*")
        by_digest = hashed.withColumn("arrived", current_timestamp()).groupBy("digest")
        reference_docs = by_digest.agg(expr("min(struct(arrived, place)) AS first"))
        reference_docs = reference_docs.select(
            "digest", "first.arrived", "first.place.*"
        )

        writer = new_docs.unionByName(
            reference_docs, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/state")
            .foreachBatch(self._record)
            .start()
        )

    def groups(self) -> DataFrame:
        """Return `doc_id, keep_id, group_size, kept, digest` per processed row. Each group keeps its largest ID."""
        path = f"{self.folder}/ledger"
        ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            *[path] if exists(self.spark, path) else []
        )
        group_stats = ledger.groupBy("digest", "rival").agg(
            F.max("doc_id").alias("last"), count("*").alias("copies")
        )
        row_count = ledger.count()
        members = lookup_join(
            ledger,
            materialize(
                coalesce_for_row_count(group_stats.filter("copies > 1"), row_count)
            ),
            ["digest", "rival"],
        )
        members = coalesce_for_row_count(members, row_count).withColumn(
            "keep_id", coalesce("last", "doc_id")
        )
        return members.selectExpr(
            "doc_id",
            "keep_id",
            "nvl(copies, 1) AS group_size",
            "doc_id <=> keep_id AS kept",
            "digest",
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger. `rival` is empty, or `=` plus the normalised text on a hash collision."""
        with scratch_tables(self.spark) as scratch:
            batch_rows = scratch(batch)
            row_count = batch_rows.count()
            reference_docs = batch_rows.filter("arrived IS NOT NULL").selectExpr(
                "digest", "struct(file, row) AS witness"
            )
            new_docs = scratch(
                coalesce_for_row_count(
                    lookup_join(
                        batch_rows.filter("arrived IS NULL"),
                        reference_docs,
                        ["digest"],
                        "inner",
                    ),
                    row_count,
                )
            )
            is_candidate = expr("struct(file, row) <> witness")
            candidates = new_docs.filter(is_candidate)

            reference_locations = candidates.selectExpr(
                "digest", "witness.*", "true AS is_witness"
            ).distinct()
            locations = candidates.selectExpr(
                "digest", "file", "row", "false AS is_witness", "doc_id"
            )
            locations = scratch(
                coalesce_for_row_count(
                    locations.unionByName(
                        reference_locations, allowMissingColumns=True
                    ),
                    row_count,
                )
            )
            texts = scratch(self._fetch(locations))
            reference_texts = texts.filter("is_witness").selectExpr(
                "digest", "content AS original"
            )
            compared = lookup_join(
                texts.filter("NOT is_witness"), reference_texts, ["digest"], "inner"
            ).selectExpr(
                "doc_id",
                "digest",
                "if(content = original, '', concat('=', content)) AS rival",
            )
            entries = (
                new_docs.filter(~is_candidate)
                .selectExpr("doc_id", "digest", "'' AS rival")
                .unionByName(compared)
            )
            entries.write.mode("overwrite").parquet(
                f"{self.folder}/ledger/batch={batch_id}"
            )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Look up the normalised `content` at each `(file, row)` location, reading only the referenced files.

        The collected file list is no larger than the source listing that Spark already holds on the driver.
        """
        file_hashes = [
            str(file_hash)
            for (file_hash,) in locations.select(xxhash64("file")).distinct().collect()
        ]
        source_rows = (
            self.spark.read.schema(_DOCUMENTS_SCHEMA)
            .parquet(self.source)
            .filter(
                f"xxhash64(_metadata.file_path) IN ({', '.join(file_hashes) or 'NULL'})"
            )
            .select(*map(expr, _ROW_LOCATOR_COLUMNS), to_valid_text().alias("text"))
        )
        missing_doc_error = raise_error(
            concat(lit("A document that was seen earlier is no longer in "), "file")
        )
        joined = locations.hint("shuffle_hash").join(
            apply_bloom_filter(source_rows, locations, "file", "row"),
            ["file", "row"],
            "left",
        )
        return joined.withColumn(
            "content", coalesce(self.normalise(col("text")), missing_doc_error)
        ).drop("text", "file", "row")


def find_duplicate_groups_in_files(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Stream all of `source` through a new `DuplicateLedger` with the given options and return its duplicate groups."""
    temp_dir = create_temp_dir(spark, "duplicates")
    try:
        ledger = DuplicateLedger(spark, source, temp_dir.path, **options)
        ledger.start().awaitTermination()
        return materialize(ledger.groups())
    finally:
        temp_dir.discard()


def find_duplicate_groups(documents: DataFrame, **options) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, digest` for each row, staging the input as Parquet to stream it.

    Null and empty texts are equal. Duplicate rows are each counted and get the same result. A null ID is kept only if
    its group has no non-null ID. Other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    staging_dir = create_temp_dir(spark, "documents")
    try:
        documents.select(
            col("doc_id").cast("long"), to_valid_text().alias("text")
        ).write.parquet(staging_dir.path)
        return find_duplicate_groups_in_files(spark, staging_dir.path, **options)
    finally:
        staging_dir.discard()
