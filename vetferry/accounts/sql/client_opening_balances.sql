WITH owned AS (
    SELECT source_system AS source, clinic_id, client_id, count(DISTINCT pet_id) AS n FROM staged_pets GROUP BY ALL
),
billed AS (SELECT source, clinic_id, client_id, count(*) AS n, sum(amount_cents) AS cents FROM invoices GROUP BY ALL),
payers AS (
    SELECT source AS source_system, clinic_id, invoice_id, min(client_id) AS client_id FROM invoices GROUP BY ALL
),
paid AS (
    SELECT source_system AS source, clinic_id, client_id, sum(amount_cents) AS cents
    FROM staged_payments JOIN payers USING (source_system, clinic_id, invoice_id) GROUP BY ALL
)
SELECT id, source, clinic_id, client_id, coalesce(owned.n, 0) AS pet_count, coalesce(billed.n, 0) AS invoice_count,
       coalesce(billed.cents, 0)::BIGINT AS billed_cents, coalesce(paid.cents, 0)::BIGINT AS paid_cents,
       billed_cents - paid_cents AS balance_cents
FROM (SELECT DISTINCT id, source, clinic_id, source_id AS client_id FROM targets WHERE entity = 'clients')
LEFT JOIN owned USING (source, clinic_id, client_id)
LEFT JOIN billed USING (source, clinic_id, client_id)
LEFT JOIN paid USING (source, clinic_id, client_id)
