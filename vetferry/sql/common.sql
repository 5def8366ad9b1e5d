WITH feed_rows AS (
    SELECT 'sys1_invoices' AS table_name, 'vet_system_one' AS source,
           clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date
    FROM sys1_invoices
    UNION ALL
    SELECT 'sys1_archive', 'vet_system_one', clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date
    FROM sys1_archive
    UNION ALL
    SELECT 'sys2_sales', 'vet_system_two', clinic, document, owner, clinician,
           (gross::DECIMAL(30, 2) * 100)::BIGINT, issued
    FROM sys2_sales
    UNION ALL
    SELECT 'sys3_ledger', 'vet_system_three', site, reference, account, staff, minor_units, date
    FROM sys3_ledger
    UNION ALL
    SELECT 'sys4_documents', 'vet_system_four', d.location.id, d.id, d.customer.id, vet_id, d.total.cents, date
    FROM sys4_documents d
    UNION ALL
    SELECT 'sys5_charges', 'vet_system_five', branch, number, c.customer, vet_id,
           CASE WHEN is_credit THEN -cents ELSE cents END, date
    FROM sys5_charges c
),
invoices AS (SELECT * EXCLUDE (table_name) FROM feed_rows),
dated_invoices AS (
    SELECT *,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND invoice_date >= '0001'
                THEN try_cast(invoice_date AS DATE) END AS day
    FROM feed_rows
),
records AS (
    SELECT 'clients' AS entity, 'client' AS kind, source_system AS source, clinic_id, client_id AS source_id, name
    FROM staged_clients
    UNION ALL BY NAME
    SELECT 'pets' AS entity, 'pet' AS kind, source_system AS source, clinic_id, pet_id AS source_id,
           'client' AS parent_kind, client_id AS parent_id, name
    FROM staged_pets
    UNION ALL BY NAME
    SELECT 'invoices' AS entity, 'invoice' AS kind, table_name, source, clinic_id, invoice_id AS source_id,
           'client' AS parent_kind, client_id AS parent_id, vet_id, amount_cents, invoice_date
    FROM feed_rows
    UNION ALL BY NAME
    SELECT 'payments' AS entity, 'payment' AS kind, source_system AS source, clinic_id, payment_id AS source_id,
           'invoice' AS parent_kind, invoice_id AS parent_id, amount_cents
    FROM staged_payments
),
reexported_records AS (
    SELECT 'invoices' AS entity, 'invoice' AS kind, 'vet_system_one' AS source, clinic_id,
           invoice_id AS source_id, 'client' AS parent_kind, client_id AS parent_id,
           vet_id, amount_cents, invoice_date, exported_at
    FROM sys1_reexports
),
all_records AS (SELECT * FROM records UNION ALL BY NAME SELECT * FROM reexported_records),
-- Lengths count UTF-16 code units, so a character beyond U+FFFF counts twice.
digests AS (
    SELECT *,
           md5(array_to_string(
               [length(regexp_replace(part, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) || ':' || part
                FOR part IN [source, clinic_id, kind, source_id]], '')) AS hex
    FROM (
        SELECT source, clinic_id, kind, source_id FROM all_records
        UNION
        SELECT source, clinic_id, parent_kind, parent_id FROM all_records
    )
    WHERE source_id IS NOT NULL
),
stable_ids AS (
    SELECT * EXCLUDE (hex),
           hex[1:8] || '-' || hex[9:12] || '-3' || hex[14:16] || '-'
               || lower(to_hex(8 + ('0x' || hex[17])::INT % 4)) || hex[18:20] || '-' || hex[21:32] AS id
    FROM digests
),
latest_vets AS (
    SELECT * FROM vet_versions
    QUALIFY row_number() OVER (
        PARTITION BY vet_id
        ORDER BY updated_at DESC NULLS LAST, revision DESC NULLS LAST, active DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
),
active_vets AS (SELECT vet_id, name AS vet_name FROM latest_vets WHERE active),
all_targets AS (
    SELECT r.*, own.id, v.vet_name,
           CASE WHEN r.parent_kind = 'client' THEN parent.id END AS client_id,
           CASE WHEN r.parent_kind = 'invoice' THEN parent.id END AS invoice_id
    FROM all_records r
    LEFT JOIN stable_ids own USING (source, clinic_id, kind, source_id)
    LEFT JOIN stable_ids parent
        ON parent.source = r.source AND parent.clinic_id = r.clinic_id
        AND parent.kind = r.parent_kind AND parent.source_id = r.parent_id
    LEFT JOIN active_vets v ON v.vet_id = r.vet_id
),
targets AS (SELECT * FROM all_targets WHERE exported_at IS NULL),
reexported_targets AS (SELECT * FROM all_targets WHERE exported_at IS NOT NULL),
newest_sound_exports AS (
    SELECT clinic_id, max(exported_at) AS exported_at
    FROM (
        SELECT clinic_id, exported_at FROM sys1_reexports GROUP BY ALL
        HAVING bool_and(invoice_id IS NOT NULL AND client_id IS NOT NULL AND amount_cents IS NOT NULL)
    )
    GROUP BY ALL
),
checked_records AS (
    SELECT r.*,
           count(*) OVER (PARTITION BY entity, source, clinic_id, source_id) > 1 AS repeated,
           parent_kind IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM records p
               WHERE p.kind = r.parent_kind AND p.source = r.source
                 AND p.clinic_id = r.clinic_id AND p.source_id = r.parent_id
           ) AS orphaned
    FROM records r
),
findings AS (
    SELECT *, 'duplicate_id' AS code FROM checked_records WHERE repeated
    UNION ALL
    SELECT *, 'unresolved_' || parent_kind || '_id' FROM checked_records WHERE orphaned
),
client_names AS (
    SELECT source_system AS source, clinic_id, client_id,
           nullif(regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g'), '') AS name
    FROM staged_clients
)
