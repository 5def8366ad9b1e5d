"""Small export datasets for tests. All clinics, people, pets and amounts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from vetferry import Exports
from vetferry.model import BIGINT, columns
from vetferry.runtime.session import local_frame
from vetferry.sources.feeds import SYSTEMS
from vetferry.sources.layouts import EXPORT_SCHEMAS

SCHEMAS = EXPORT_SCHEMAS | {
    "orders": columns(
        o_orderkey=BIGINT,
        o_custkey=BIGINT,
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
    ),
    "customer": columns(c_custkey=BIGINT, c_nationkey=IntegerType()),
}

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 9, 2, 30) for month in (1, 2, 3))

# Convert a (clinic, invoice, client, vet, cents, date) tuple to each source system's export format.
_INVOICE_EXPORT_CONVERTERS = {
    "sys1_invoices": lambda *invoice: invoice,
    "sys2_sales": lambda clinic, inv, client, vet, cents, date: (
        clinic,
        inv,
        client,
        vet,
        Decimal(cents) / 100,
        date,
    ),
    "sys3_ledger": lambda *invoice: invoice,
    "sys4_documents": lambda clinic, inv, client, vet, cents, date: (
        {"id": clinic},
        inv,
        {"id": client},
        vet,
        {"cents": cents},
        date,
    ),
    "sys5_charges": lambda clinic, inv, client, vet, cents, date: (
        clinic,
        inv,
        client,
        vet,
        abs(cents),
        cents < 0,
        date,
    ),
}


def make_clean_tables(**overrides: list) -> dict[str, list]:
    """Build tables for two clinics with overlapping IDs, with the same valid records in all five source systems."""
    invoices = [
        ("north", "i1", "c1", "v1", 1000, "2021-01-01"),
        ("north", "i2", "c1", None, 2000, "2021-01-04"),
        ("north", "i3", "c1", "v2", -500, "2021-01-04"),
        ("south", "i1", "c1", "v1", 4000, "2021-01-04"),
    ]
    tables = {
        name: [convert(*invoice) for invoice in invoices]
        for name, convert in _INVOICE_EXPORT_CONVERTERS.items()
    }
    tables |= {
        "sys1_archive": [("north", "h1", "c1", "v1", 700, "2018-12-31")],
        "sys1_reexports": [],
        "staged_clients": [
            (c, "c1", name, s)
            for s in SYSTEMS
            for c, name in [("north", "Ida"), ("south", "Max")]
        ],
        "staged_pets": [("north", "p1", "c1", "Fig", source) for source in SYSTEMS],
        "staged_payments": [("north", "r1", "i1", 1000, source) for source in SYSTEMS],
        "vet_versions": [
            ("v1", "Dr Old", True, "2021-01-01", 1),
            ("v1", "Dr New", True, "2021-01-01", 2),
            ("v2", "Dr Gone", False, "2021-01-01", 1),
        ],
        "clinics": [("north", "North Practice"), ("south", "South Practice")],
    }
    return tables | overrides


def make_dirty_tables(seed: int) -> dict[str, list]:
    """Generate deliberately corrupted rows from low-cardinality values, so duplicates, ties and orphans are common."""
    rng = random.Random(seed)
    clinics = ["central"] * 5 + [
        "0042",
        "42",
        "east/2",
        "mobile unit",
        "er:night",
        "o'hare 50%=[ü]",
    ]
    blanks = ["", "  ", "\t", " "]
    clients = ["WALKIN"] * 5 + [
        "c1",
        "C1",
        " c1",
        "c2",
        "c3",
        "c4",
        "ç5",
        "Ç5",
        "🐶",
        *blanks,
    ]
    invoices = ["DEPOSITS"] * 3 + [
        "A1",
        "a1 ",
        "A2",
        "A005x",
        "A9",
        "7",
        "12",
        "B٣4",
        "🐶3",
        "￿",
        *blanks,
    ]
    invoices += ["A" + "9" * 18, "A" + "1" * 19, "line\n4", "line\n8"]
    vets = ["UNKNOWN"] * 4 + ["v1", "v1", "v1", "v2", "v3", "v4", "V1", "", None]
    dates = [
        "2018-12-31",
        "2021-03-04",
        "2021-03-04",
        "2024-02-29",
        "2024-10-03",
        "2024-11-02",
        "2024-12-02",
    ]
    bad_dates = [
        None,
        "",
        "n/a",
        "2023-02-29",
        "0000-01-01",
        "2021-3-4",
        "2021-03-04\n",
        "2021-03-04 00:00",
    ]
    bad_dates += ["03/04/2021", "25/04/2021", "04/25/2021", "4.4.2021"]
    amounts = [0, 1999, 1999, 1999, -1999, 250, 5_000_000_000]
    names = [
        None,
        "",
        " ",
        "Ann Lee",
        " ann  LEE",
        "Anne Lee",
        "Ann Lea",
        "Bo Lee",
        "Émile Roy",
        "ÉMILE ROY",
    ]
    names += [
        "Emile Roy",
        "𠮷 Roy",
        "x Roy",
        "Ann\tLee",
        "Kim Oak\nnote",
        "a",
        "b",
        "ab",
        "ba",
    ]

    def make_rows(count: int, *domains: Sequence) -> list[tuple]:
        sampled_rows = [tuple(map(rng.choice, domains)) for _ in range(count)]
        return sampled_rows + sampled_rows[:4]

    def make_invoice_rows(count: int) -> list[tuple]:
        return make_rows(
            count,
            clinics,
            invoices,
            clients,
            vets,
            amounts,
            dates * 3 + bad_dates + ["2025-06-01"],
        )

    tables = {
        name: [convert(*row) for row in make_invoice_rows(90)]
        for name, convert in _INVOICE_EXPORT_CONVERTERS.items()
    }
    tables["sys5_charges"] += make_rows(
        12, clinics, invoices, clients, vets, amounts, [True, False, None], dates
    )
    tables["sys1_invoices"] += tables["sys1_invoices"][:1] * 40
    reexports = [
        (*row, rng.choice([JANUARY, FEBRUARY, MARCH])) for row in make_invoice_rows(60)
    ]
    reexports += [(*row, MARCH) for row in tables["sys1_invoices"][:60]]
    reexports += make_rows(
        6,
        clinics[4:],
        ["A1", None],
        ["c1", None],
        vets,
        [5, None],
        dates,
        [FEBRUARY, MARCH],
    )
    prices = [
        19.99,
        1.005,
        -1.005,
        0.004,
        9.9e14,
        1e15,
        float("nan"),
        float("inf"),
        None,
    ]
    return tables | {
        "sys1_archive": make_invoice_rows(30),
        "sys1_reexports": reexports,
        "staged_clients": make_rows(130, clinics, clients, names, SYSTEMS)
        + [("tidy", "c1", "Ida", SYSTEMS[0])],
        "staged_pets": make_rows(
            90,
            clinics,
            ["p1", "p2", "p3", ""],
            clients,
            ["Fig", " FIG", "Rex", "", None],
            SYSTEMS,
        ),
        "staged_payments": make_rows(
            200, clinics, ["r1", "r2", "r3", "r4", " "], invoices, amounts, SYSTEMS
        ),
        "vet_versions": make_rows(
            50,
            vets[4:-1],
            ["Dr A", "Dr B", None],
            [True, True, False, None],
            [*dates[:5], None],
            [1, 2, None],
        ),
        "clinics": [
            (clinic, rng.choice(["Practice", None]))
            for clinic in [*clinics[4:], "tidy", "unused"]
        ],
        "orders": [
            (key, key % 4, price, rng.choice([MARCH, None]))
            for key, price in enumerate(prices * 4)
        ],
        "customer": [(0, 7), (1, 7), (2, None)],
    }


def append_export_file(export_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append a Parquet file to an export. The archive's first two columns are swapped to match the real archive."""
    schema = to_arrow_schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    if name == "sys1_archive":
        table = table.select([1, 0, 2, 3, 4, 5])
    table_dir = export_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(table, path := table_dir / f"{file_index:03}.parquet")
    # Streaming file sources order files by modification time, so set distinct mtimes to avoid ties.
    os.utime(path, (MARCH.timestamp() + file_index,) * 2)


def write_exports(export_dir: Path, tables: dict[str, list], files: int = 1) -> str:
    for name, rows in tables.items():
        for part in range(files):
            append_export_file(export_dir, name, rows[part::files])
    return str(export_dir)


def make_in_memory_exports(spark: SparkSession, tables: dict[str, list]) -> Exports:
    return Exports.of_frames(
        spark, {n: local_frame(spark, rows, SCHEMAS[n]) for n, rows in tables.items()}
    )
