"""Source definitions and the migration plan that maps their exports to the four target tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from vetferry.functions.text import is_one_of
from vetferry.model import (
    ENTITIES,
    INVOICE_FIELDS,
    INVOICES,
    Batch,
    Entity,
    typed,
    union_all,
)
from vetferry.plans.mapping import (
    LOOKUP_TABLES,
    map_invoices,
    map_invoices_for_store,
    get_origin_columns,
    to_target,
)
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import SYSTEMS, Feed, get_feeds, load_marked_invoices
from vetferry.sources.records import (
    STAGED_TABLES,
    for_clinics,
    load_staged,
    require_clinic,
)
from vetferry.sources.schema_check import validate_schema

InvoiceLoader = Callable[[Exports], DataFrame]
InvoiceMapping = Callable[[DataFrame, Exports], DataFrame]


@dataclass(frozen=True)
class Source:
    """A source billing system.

    `loader` returns its invoices with the `INVOICE_FIELDS` schema. `mapping` converts canonical invoices to
    target invoices. `tables` optionally lists the exports the loader reads, so they can be opened together.
    """

    name: str
    loader: InvoiceLoader
    mapping: InvoiceMapping = map_invoices
    tables: tuple[str, ...] = ()

    @classmethod
    def of_feeds(cls, *feeds: Feed) -> Source:
        return cls(
            feeds[0].source,
            partial(load_marked_invoices, feeds=feeds),
            tables=tuple(f.table for f in feeds),
        )


BILLING_SYSTEMS = tuple(Source.of_feeds(*get_feeds(name)) for name in SYSTEMS)


@dataclass(frozen=True)
class Migration:
    """An immutable migration plan for a set of sources and their exports. Builder methods return a new instance."""

    exports: Exports
    sources: tuple[Source, ...] = BILLING_SYSTEMS
    clinics: tuple[str, ...] | None = None
    origins: bool = False

    @property
    def source_names(self) -> list[str]:
        return [source.name for source in self.sources]

    def source(self, name: str) -> Source:
        if name not in self.source_names:
            raise ValueError(
                f"Unknown source {name!r}; registered are {', '.join(self.source_names)}"
            )
        return self.sources[self.source_names.index(name)]

    def with_source(self, source: Source) -> Migration:
        """Register a source, replacing any existing source with the same name."""
        if not source.name.strip():
            raise ValueError("A source needs a name")
        return replace(
            self, sources=(*(s for s in self.sources if s.name != source.name), source)
        )

    def with_mapping(self, name: str, mapping: InvoiceMapping) -> Migration:
        """Override the invoice mapping for a single source."""
        return self.with_source(replace(self.source(name), mapping=mapping))

    def only(self, name: str, *other_names: str) -> Migration:
        """Restrict the migration to the given registered sources."""
        return replace(
            self, sources=tuple(map(self.source, dict.fromkeys((name, *other_names))))
        )

    def for_clinics(self, *clinics: str) -> Migration:
        """Restrict the migration to the given clinics. Exports are filtered before any joins."""
        selected_clinics = (
            c
            for c in map(require_clinic, clinics)
            if self.clinics is None or c in self.clinics
        )
        return replace(self, clinics=tuple(selected_clinics))

    def for_store(self) -> Migration:
        """Include the `INVOICE_ORIGIN` columns on invoices. A store needs them for later updates."""
        return replace(self, origins=True)

    def clinic_list(self) -> DataFrame:
        """Return the clinics lookup table, filtered to the clinics in this migration."""
        return self._narrowed(self.exports.check(*LOOKUP_TABLES).table("clinics"))

    def exported_invoices(self) -> DataFrame:
        """Return canonical invoices from the loaders, before mapping."""
        self._open()
        return self._load(self.sources)

    def exported(self) -> Batch:
        """Return the exported records with their source IDs and a `source` column."""
        self._open(*STAGED_TABLES)
        return Batch(
            *(
                self.exported_invoices() if e is INVOICES else self._staged(e)
                for e in ENTITIES
            )
        )

    def invoices(self) -> DataFrame:
        """Return the target invoices. Sources that share a mapping are mapped together."""
        self._open(*LOOKUP_TABLES)
        sources_by_mapping = defaultdict(list)
        for source in self.sources:
            sources_by_mapping[source.mapping].append(source)
        return union_all(
            self._map(mapping, sources)
            for mapping, sources in sources_by_mapping.items()
        )

    def table(self, entity: Entity) -> DataFrame:
        """Return the target table for an entity."""
        return (
            self.invoices()
            if entity is INVOICES
            else to_target(entity, self._staged(entity))
        )

    def batch(self) -> Batch:
        """Return all four target tables."""
        self._open(*STAGED_TABLES, *LOOKUP_TABLES)
        return Batch(*map(self.table, ENTITIES))

    def _open(self, *tables: str) -> None:
        self.exports.open(
            *(table for source in self.sources for table in source.tables), *tables
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return df if self.clinics is None else for_clinics(df, *self.clinics)

    def _staged(self, entity: Entity) -> DataFrame:
        # Keep rows with a null source so they fail the mapping instead of being silently dropped.
        source_filter = is_one_of("source", self.source_names) | isnull("source")
        return self._narrowed(load_staged(self.exports, entity).filter(source_filter))

    def _load(self, sources: Iterable[Source]) -> DataFrame:
        def load_canonical_invoices(source: Source) -> DataFrame:
            label = f"The loader of {source.name}"
            loaded_df = validate_schema(
                source.loader(self.exports), INVOICE_FIELDS, label, exact=False
            )
            select_exprs = [
                *map(typed, INVOICE_FIELDS),
                *(get_origin_columns(loaded_df) if self.origins else []),
            ]
            return loaded_df.withColumn("source", lit(source.name)).selectExpr(
                "source", *select_exprs
            )

        return self._narrowed(union_all(map(load_canonical_invoices, sources)))

    def _map(self, mapping: InvoiceMapping, sources: list[Source]) -> DataFrame:
        label = f"The invoice mapping of {', '.join(source.name for source in sources)}"
        if self.origins and mapping is map_invoices:
            mapping = map_invoices_for_store
        mapped_df = validate_schema(
            mapping(self._load(sources), self.exports), INVOICES.schema, label
        )
        return mapped_df.selectExpr(
            *INVOICES.schema.names,
            *(get_origin_columns(mapped_df) if self.origins else []),
        )
