"""The four migrated entities and their target table schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def typed(field: StructField, value: str | None = None) -> str:
    """Return SQL that casts the field's column, or the expression `value`, to the field's type, aliased to its name."""
    return f"CAST({value or field.name} AS {field.dataType.simpleString()}) AS {field.name}"


@dataclass(frozen=True)
class Entity:
    """A target table's name, singular record name (`kind`), schema and the parent entity that it references."""

    name: str
    kind: str
    schema: StructType
    parent: Entity | None = None

    @property
    def key(self) -> str:
        """The name of the ID column in this entity's export, which is also the foreign key in its children."""
        return f"{self.kind}_id"


CLIENTS = Entity("clients", "client", columns(id=TEXT, clinic_id=TEXT, name=TEXT))
PETS = Entity(
    "pets", "pet", columns(id=TEXT, clinic_id=TEXT, client_id=TEXT, name=TEXT), CLIENTS
)
INVOICES = Entity(
    "invoices",
    "invoice",
    columns(
        id=TEXT,
        source=TEXT,
        clinic_id=TEXT,
        source_id=TEXT,
        client_id=TEXT,
        vet_name=TEXT,
        amount_cents=BIGINT,
        invoice_date=TEXT,
    ),
    CLIENTS,
)
PAYMENTS = Entity(
    "payments",
    "payment",
    columns(id=TEXT, clinic_id=TEXT, invoice_id=TEXT, amount_cents=BIGINT),
    INVOICES,
)

# Listed in publishing order, with parents before their children.
ENTITIES = (CLIENTS, PETS, INVOICES, PAYMENTS)
PARENT_ENTITIES = (CLIENTS, INVOICES)
CHILD_ENTITIES = (PETS, INVOICES, PAYMENTS)

# Exported IDs are scoped to one clinic in one source system.
SOURCE_CLINIC_KEY = ("source", "clinic_id")
CLIENT_KEY = (*SOURCE_CLINIC_KEY, "client_id")
INVOICE_KEY = (*SOURCE_CLINIC_KEY, "invoice_id")

# Output schema of every invoice loader. Prepending `source` gives the canonical invoice columns.
INVOICE_FIELDS = columns(
    clinic_id=TEXT,
    invoice_id=TEXT,
    client_id=TEXT,
    vet_id=TEXT,
    amount_cents=BIGINT,
    invoice_date=TEXT,
)
CANONICAL_INVOICE = ("source", *INVOICE_FIELDS.names)

# Lineage columns stored alongside the target model for later updates: the incremental export an invoice came from,
# its exported foreign keys if it is archived, and the vet whose current name it uses. Each is null if not applicable.
INVOICE_ORIGIN = columns(
    exported_at=TimestampNTZType(),
    archived_as=columns(client_id=TEXT, vet_id=TEXT),
    named_after=columns(vet_id=TEXT),
)


class Batch(NamedTuple):
    """One lazy DataFrame per entity, in either the export schema or the target model."""

    clients: DataFrame
    pets: DataFrame
    invoices: DataFrame
    payments: DataFrame

    def of(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def items(self) -> Iterator[tuple[Entity, DataFrame]]:
        return zip(ENTITIES, self)

    def stack(
        self, transform: Callable[[Entity, DataFrame], DataFrame] = lambda _, df: df
    ) -> DataFrame:
        """Transform and union all four DataFrames, adding an `entity` column. Missing columns are null."""
        return union_all(
            transform(entity, df).selectExpr(f"'{entity.name}' AS entity", "*")
            for entity, df in self.items()
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name rather than position, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
