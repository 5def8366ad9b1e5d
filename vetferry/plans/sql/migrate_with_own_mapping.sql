WITH names_then AS (
    SELECT i.vet_id, i.invoice_date, CASE WHEN active THEN name END AS name_then
    FROM (SELECT DISTINCT vet_id, invoice_date FROM invoices) i
    JOIN vet_versions v ON v.vet_id = i.vet_id AND v.updated_at <= i.invoice_date
    QUALIFY row_number() OVER (
        PARTITION BY i.vet_id, i.invoice_date
        ORDER BY updated_at DESC, revision DESC NULLS LAST, active DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
)
SELECT id, source, clinic_id, source_id, client_id,
       CASE WHEN source = 'vet_system_one' THEN name_then ELSE vet_name END AS vet_name, amount_cents, invoice_date
FROM targets
LEFT JOIN names_then USING (vet_id, invoice_date)
WHERE entity = 'invoices'
