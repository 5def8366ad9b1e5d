"""The expected schema of each export."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vetferry.model import BIGINT, INVOICE_FIELDS, TEXT, columns

EXPORT_SCHEMAS: dict[str, StructType] = {
    "sys1_invoices": INVOICE_FIELDS,
    "sys1_archive": INVOICE_FIELDS,
    "sys1_reexports": StructType(
        [*INVOICE_FIELDS, StructField("exported_at", TimestampNTZType())]
    ),
    "sys2_sales": columns(
        clinic=TEXT,
        document=TEXT,
        owner=TEXT,
        clinician=TEXT,
        gross=DecimalType(18, 2),
        issued=TEXT,
    ),
    "sys3_ledger": columns(
        site=TEXT,
        reference=TEXT,
        account=TEXT,
        staff=TEXT,
        minor_units=BIGINT,
        date=TEXT,
    ),
    "sys4_documents": columns(
        location=columns(id=TEXT),
        id=TEXT,
        customer=columns(id=TEXT),
        vet_id=TEXT,
        total=columns(cents=BIGINT),
        date=TEXT,
    ),
    "sys5_charges": columns(
        branch=TEXT,
        number=TEXT,
        customer=TEXT,
        vet_id=TEXT,
        cents=BIGINT,
        is_credit=BooleanType(),
        date=TEXT,
    ),
    "staged_clients": columns(
        clinic_id=TEXT, client_id=TEXT, name=TEXT, source_system=TEXT
    ),
    "staged_pets": columns(
        clinic_id=TEXT, pet_id=TEXT, client_id=TEXT, name=TEXT, source_system=TEXT
    ),
    "staged_payments": columns(
        clinic_id=TEXT,
        payment_id=TEXT,
        invoice_id=TEXT,
        amount_cents=BIGINT,
        source_system=TEXT,
    ),
    "vet_versions": columns(
        vet_id=TEXT, name=TEXT, active=BooleanType(), updated_at=TEXT, revision=BIGINT
    ),
    "clinics": columns(clinic_id=TEXT, clinic_name=TEXT),
}
