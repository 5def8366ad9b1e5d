"""The invoice feeds of the five billing systems and their mappings to the canonical invoice schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vetferry.functions.money import cents_sql
from vetferry.model import INVOICE_FIELDS, typed, union_all
from vetferry.sources.exports import Exports

SYSTEM_ONE = "vet_system_one"
SYSTEM_TWO = "vet_system_two"
SYSTEM_THREE = "vet_system_three"
SYSTEM_FOUR = "vet_system_four"
SYSTEM_FIVE = "vet_system_five"
SYSTEMS = (SYSTEM_ONE, SYSTEM_TWO, SYSTEM_THREE, SYSTEM_FOUR, SYSTEM_FIVE)


@dataclass(frozen=True)
class Feed:
    """An invoice export. `fields` maps canonical columns to SQL expressions wherever the export's columns differ."""

    table: str
    source: str
    fields: Mapping[str, str] = field(default_factory=dict)

    def normalize(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Map this feed's batch or streaming DataFrame to the canonical schema, adding `extra_exprs` as columns.

        Strings, including dates, are never trimmed, parsed or reformatted.
        """
        canonical_exprs = (
            typed(column, self.fields.get(column.name)) for column in INVOICE_FIELDS
        )
        return df.selectExpr(
            f"'{self.source}' AS source", *canonical_exprs, *extra_exprs
        )

    def load(self, exports: Exports, *extra_exprs: str) -> DataFrame:
        return self.normalize(exports.table(self.table), *extra_exprs)


CURRENT = Feed("sys1_invoices", SYSTEM_ONE)
ARCHIVE = Feed("sys1_archive", SYSTEM_ONE)
SALES = Feed(
    "sys2_sales",
    SYSTEM_TWO,
    {
        "clinic_id": "clinic",
        "invoice_id": "document",
        "client_id": "owner",
        "vet_id": "clinician",
        "amount_cents": cents_sql("gross"),
        "invoice_date": "issued",
    },
)
LEDGER = Feed(
    "sys3_ledger",
    SYSTEM_THREE,
    {
        "clinic_id": "site",
        "invoice_id": "reference",
        "client_id": "account",
        "vet_id": "staff",
        "amount_cents": "minor_units",
        "invoice_date": "date",
    },
)
DOCUMENTS = Feed(
    "sys4_documents",
    SYSTEM_FOUR,
    {
        "clinic_id": "location.id",
        "invoice_id": "id",
        "client_id": "customer.id",
        "amount_cents": "total.cents",
        "invoice_date": "date",
    },
)
CHARGES = Feed(
    "sys5_charges",
    SYSTEM_FIVE,
    {
        "clinic_id": "branch",
        "invoice_id": "number",
        "client_id": "customer",
        "amount_cents": "if(is_credit, -CAST(cents AS BIGINT), cents)",
        "invoice_date": "date",
    },
)

FEEDS = (CURRENT, ARCHIVE, SALES, LEDGER, DOCUMENTS, CHARGES)
FEED_TABLES = tuple(feed.table for feed in FEEDS)


def get_feeds(*sources: str) -> list[Feed]:
    return [feed for feed in FEEDS if feed.source in sources]


def load_invoices(exports: Exports, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the union of the feeds in the canonical schema, without deduplicating."""
    exports.open(*(feed.table for feed in feeds))
    return union_all(feed.load(exports) for feed in feeds)


def load_marked_invoices(exports: Exports, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Load invoices for publishing, tagging archived rows with `archived_as` so re-exports do not overwrite them."""
    exports.open(*(feed.table for feed in feeds))
    archived_expr = "struct(client_id, vet_id) AS archived_as"
    return union_all(
        feed.load(exports, archived_expr) if feed is ARCHIVE else feed.load(exports)
        for feed in feeds
    )
