"""Primary key and referential integrity checks.

A finding identifies an invalid row by its `entity`, clinic and ID (`record_id`), and has a `code`:

- `duplicate_id`: reported for every row whose ID is not unique in its table. Null IDs never count as duplicates.
- `missing_id`: the target ID is null, empty or only spaces.
- `unresolved_client_id`, `unresolved_invoice_id`: the foreign key matches no parent in the row's clinic.

All checks derive from one aggregation that counts each ID's occurrences as a primary key and as a foreign
key. This avoids joining the tables, and no single task receives all the rows of a hot parent key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from vetferry.functions.ids import encode_binary_id, with_stable_id_by_kind
from vetferry.functions.money import total
from vetferry.functions.text import is_missing, is_one_of
from vetferry.model import (
    SOURCE_CLINIC_KEY,
    CHILD_ENTITIES,
    ENTITIES,
    PARENT_ENTITIES,
    Batch,
    Entity,
    union_all,
)
from vetferry.operators.grouping import (
    SLICE_COLUMN,
    Step,
    apply_per_key,
    find_rare_groups,
    slice_columns,
)
from vetferry.operators.joins import sparse_lookup_join
from vetferry.operators.multisets import repeat_rows
from vetferry.operators.skew import Sample
from vetferry.runtime.workspace import materialize
from vetferry.sources.records import with_common_keys

_CLINIC_KEY = ("clinic_id",)
_KEY = ("owner", "key")
_IDENTITY_CODES = ("duplicate_id", "missing_id")
_FLAGS = (*_IDENTITY_CODES, "absent")
_PARENT_TABLE_EXPR = "CASE entity {} END".format(
    " ".join(
        f"WHEN '{child.name}' THEN '{child.parent.name}'" for child in CHILD_ENTITIES
    )
)

# Each key's contribution to the `tally` metrics, based on its validation flags.
_COUNT_EXPRS = {
    "row_count": "own_rows",
    "unique_ids": "if(absent, 0, 1)",
    **{code: f"if({code}, own_rows, 0)" for code in _IDENTITY_CODES},
    **{
        f"orphaned_{child.name}": f"if(absent, {child.name}_rows, 0)"
        for child in CHILD_ENTITIES
    },
}


def _unresolved_code(child: Entity) -> str:
    return f"unresolved_{child.parent.key}"


def _build_stack_expr(row_exprs: Sequence[str], aliases: str) -> str:
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({aliases})"


@dataclass(frozen=True)
class KeyProfile:
    """Primary and foreign key statistics for a batch.

    `keys` has one row per `key` present or expected in the `owner` table within a `scope`, with its row count
    (`own_rows`), the row count and amount in cents of each referencing entity, and validation flags.
    An optional `sample` of the batch avoids extra scans for partition planning and does not affect results.
    """

    records: DataFrame
    scope: Sequence[str]
    ids_include_clinic: bool
    missing: Column
    sample: DataFrame | None = None

    @classmethod
    def of_targets(
        cls,
        batch: Batch,
        ids_include_clinic: bool = False,
        scope: Sequence[str] = _CLINIC_KEY,
        sample: Batch | None = None,
    ) -> KeyProfile:
        """Profile tables in the target model, where IDs must be unique across all clinics.

        Stable IDs differ across clinics by construction. Set `ids_include_clinic` for them to avoid a shuffle.
        """
        return cls._take(
            batch, scope, "id", ids_include_clinic, is_missing("key"), sample
        )

    @classmethod
    def of_exports(cls, records: Batch, sample: Batch | None = None) -> KeyProfile:
        """Profile source IDs to predict findings on the mapped tables without computing target IDs.

        A blank source ID maps to a valid target ID, so it is not reported as missing.
        """
        return cls._take(
            records,
            SOURCE_CLINIC_KEY,
            "source_id",
            ids_include_clinic=True,
            missing=isnull("key"),
            sample=sample,
        )

    @classmethod
    def _take(
        cls,
        batch: Batch,
        scope: Sequence[str],
        id_col: str,
        ids_include_clinic: bool,
        missing: Column,
        sample: Batch | None = None,
    ) -> KeyProfile:
        def union_tables(tables: Batch) -> DataFrame:
            return tables.stack(with_common_keys).selectExpr(
                "entity", *scope, f"{id_col} AS record_id", "parent_id", "amount_cents"
            )

        return cls(
            union_tables(batch),
            scope,
            ids_include_clinic,
            missing,
            union_tables(sample) if sample else None,
        )

    @cached_property
    def keys(self) -> DataFrame:
        occurrences, skew_sample = self._derive(self._mentions)
        return apply_per_key(occurrences, _KEY, self._count, skew_like=skew_sample)

    def tally(self, *group_cols: str) -> DataFrame:
        """Aggregate counts by table and the given scope columns, for `count_findings` and `build_inventory`."""

        def compute_metrics(df: DataFrame) -> DataFrame:
            return self._count(df).withColumns(
                {f"_{name}": expr(sql) for name, sql in _COUNT_EXPRS.items()}
            )

        occurrences, skew_sample = self._derive(self._mentions)
        counts = apply_per_key(
            occurrences,
            _KEY,
            compute_metrics,
            skew_like=skew_sample,
            merge=lambda partials, _: self._pool(partials),
        )
        return counts.groupBy("owner", *group_cols).agg(
            *(total(f"_{name}").alias(name) for name in _COUNT_EXPRS)
        )

    def absent_parents(self) -> DataFrame:
        """Return each unresolved `parent_id` per referencing `entity`, with its `child_rows` and `amount_cents`."""
        # Spark pushes this filter below the shuffle, so non-parent tables are not aggregated.
        return self._absent_parents(
            self.keys.filter(
                is_one_of("owner", (parent.name for parent in PARENT_ENTITIES))
            )
        )

    def findings(self) -> DataFrame:
        """Return one finding per invalid row and code."""
        occurrences, skew_sample = self._derive(self._mentions)
        invalid_keys = materialize(
            find_rare_groups(
                occurrences,
                _KEY,
                self._count,
                " OR ".join(_FLAGS),
                self._add_up,
                skew_sample,
            )
        )
        stack_expr = _build_stack_expr(
            [f"'{code}', if({code}, own_rows, 0)" for code in _IDENTITY_CODES],
            "code, copies",
        )
        id_findings = invalid_keys.selectExpr(
            "owner AS entity", *self.scope, "key AS record_id", stack_expr
        )
        all_findings = union_all(
            [repeat_rows(id_findings, "copies"), self._orphans(invalid_keys)]
        )
        return all_findings.select("entity", *self.scope, "record_id", "code")

    def _orphans(self, invalid_keys: DataFrame) -> DataFrame:
        # A struct key makes the join null-safe, so null foreign keys also match.
        foreign_key = struct("entity", *self.scope, "parent_id")
        missing_parents = self._absent_parents(invalid_keys).select(
            foreign_key.alias("reference"), "code"
        )
        # Spark adds an extra shuffle if the two struct types differ, even if only in nullability.
        join_key = foreign_key.cast(missing_parents.schema["reference"].dataType).alias(
            "reference"
        )
        is_child = f"{_PARENT_TABLE_EXPR} IS NOT NULL"
        children, skew_sample = self._derive(
            lambda df: df.filter(is_child).select(join_key, "record_id")
        )
        orphans = sparse_lookup_join(
            children, missing_parents, ["reference"], skew_sample
        ).filter("code IS NOT NULL")
        return orphans.select("reference.*", "record_id", "code")

    def _derive(self, transform: Step) -> tuple[DataFrame, Sample | None]:
        """Apply the same row-wise transformation to the records and their sample, if any."""
        return transform(self.records), (
            None if self.sample is None else Sample(transform(self.sample))
        )

    def _mentions(self, records: DataFrame) -> DataFrame:
        key_exprs = [
            "entity, record_id, NULL",
            f"{_PARENT_TABLE_EXPR}, parent_id, entity",
        ]
        occurrences = records.selectExpr(
            *self.scope,
            "amount_cents",
            _build_stack_expr(key_exprs, "owner, key, referrer"),
        )
        return occurrences.filter("owner IS NOT NULL")

    def _count(self, occurrences: DataFrame) -> DataFrame:
        agg_exprs = ["count_if(referrer IS NULL) AS own_rows"]
        for child in CHILD_ENTITIES:
            agg_exprs.append(
                f"count_if(referrer = '{child.name}') AS {child.name}_rows"
            )
            agg_exprs.append(
                f"sum(amount_cents) FILTER (WHERE referrer = '{child.name}') AS {child.name}_cents"
            )
        return self._judge(occurrences, agg_exprs)

    def _add_up(self, partials: DataFrame) -> DataFrame:
        metric_cols = (
            name for name in partials.columns if name.endswith(("_rows", "_cents"))
        )
        return self._judge(partials, [f"sum({name}) AS {name}" for name in metric_cols])

    def _pool(self, counts: DataFrame) -> DataFrame:
        """Merge each hot key's partial aggregates and recompute its flags. Roll up other keys by table and scope."""
        is_hot = col(SLICE_COLUMN) > 0
        group_exprs = {
            SLICE_COLUMN: is_hot.cast("int"),
            "key": when(is_hot, col("key")).otherwise(""),
        }
        metric_exprs = {
            f"_{name}": when(is_hot, expr(sql)).otherwise(col(f"_{name}"))
            for name, sql in _COUNT_EXPRS.items()
        }
        sum_exprs = (
            F.sum(name).alias(name)
            for name in counts.columns
            if name in metric_exprs or name.endswith("_rows")
        )
        merged = (
            counts.withColumns(group_exprs)
            .groupBy(*group_exprs, "owner", *self.scope)
            .agg(*sum_exprs)
        )
        return merged.withColumns(self._flags(merged)).withColumns(metric_exprs)

    def _judge(self, df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
        counts = df.groupBy("owner", *self.scope, "key", *slice_columns(df)).agg(
            *map(expr, agg_exprs)
        )
        return counts.withColumns(self._flags(counts))

    def _flags(self, counts: DataFrame) -> dict[str, Column]:
        # The input is pre-aggregated, so each window has one row per clinic even for heavily duplicated IDs.
        cross_clinic_count = f"sum(own_rows) OVER (PARTITION BY {', '.join([*_KEY, *slice_columns(counts)])})"
        count_expr = "own_rows" if self.ids_include_clinic else cross_clinic_count
        return {
            "duplicate_id": expr(
                f"key IS NOT NULL AND own_rows > 0 AND {count_expr} > 1"
            ),
            "missing_id": self.missing,
            "absent": expr("own_rows = 0 OR key IS NULL"),
        }

    def _absent_parents(self, keys: DataFrame) -> DataFrame:
        child_exprs = [
            f"'{c.name}', '{_unresolved_code(c)}', {c.name}_rows, {c.name}_cents"
            for c in CHILD_ENTITIES
        ]
        stack_expr = _build_stack_expr(
            child_exprs, "entity, code, child_rows, amount_cents"
        )
        missing_parents = keys.filter("absent").selectExpr(
            "owner", *self.scope, "key AS parent_id", stack_expr
        )
        return missing_parents.filter("child_rows > 0")


def has_referential_integrity(batch: Batch, sample: Batch | None = None) -> bool:
    """Return whether every child row in the target tables has a parent in the same clinic.

    Shuffles far less data than `KeyProfile`. Given a `sample` for partition planning, it scans each table once.
    """

    def extract_keys(entity: Entity, df: DataFrame) -> DataFrame:
        pk_exprs = [f"'{entity.name}', true, id"] if entity in PARENT_ENTITIES else []
        fk_exprs = (
            [f"'{entity.parent.name}', false, {entity.parent.key}"]
            if entity.parent
            else []
        )
        ids = df.selectExpr(
            *_CLINIC_KEY,
            _build_stack_expr([*pk_exprs, *fk_exprs], "owner, present, key"),
        )
        return ids.filter("key IS NOT NULL OR NOT present").withColumn(
            "key", encode_binary_id("key")
        )

    def flag_existing_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*_CLINIC_KEY, "owner", "key", *slice_columns(df)).agg(
            expr("bool_or(present) AS present")
        )

    skew_sample = Sample(sample.stack(extract_keys)) if sample else None
    return (
        find_rare_groups(
            batch.stack(extract_keys),
            ["key"],
            flag_existing_keys,
            "NOT present",
            skew_like=skew_sample,
        ).count()
        == 0
    )


def map_findings_to_target_ids(findings: DataFrame) -> DataFrame:
    """Replace source IDs with stable IDs in findings on exported records. Only the few reported rows are hashed."""
    kind_cases = " ".join(
        f"WHEN '{entity.name}' THEN '{entity.kind}'" for entity in ENTITIES
    )
    mapped = with_stable_id_by_kind(
        findings.selectExpr("*", f"CASE entity {kind_cases} END AS kind"), "record_id"
    )
    return mapped.drop("source", "kind")


def _get_grouping_columns(key_counts: DataFrame) -> list[str]:
    return key_counts.columns[1 : key_counts.columns.index("row_count")]


def count_findings(key_counts: DataFrame) -> DataFrame:
    """Return `affected_rows` by entity, code and the input's grouping columns. Empty if there are no findings."""
    count_exprs = [f"owner, '{code}', {code}" for code in _IDENTITY_CODES]
    count_exprs += [
        f"'{c.name}', '{_unresolved_code(c)}', orphaned_{c.name}"
        for c in CHILD_ENTITIES
    ]
    unpivoted = key_counts.selectExpr(
        *_get_grouping_columns(key_counts),
        _build_stack_expr(count_exprs, "entity, code, affected_rows"),
    )
    return unpivoted.filter("affected_rows > 0")


def build_inventory(key_counts: DataFrame) -> DataFrame:
    """Return the row and distinct ID counts per entity, which `KeyProfile.tally` provides at no extra cost."""
    non_empty = key_counts.filter("row_count > 0")
    return non_empty.selectExpr(
        "owner AS entity", *_get_grouping_columns(key_counts), "row_count", "unique_ids"
    )
