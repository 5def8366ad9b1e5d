SELECT source, clinic_id, client_id, row_number() OVER history AS line_no, invoice_date, invoice_id, amount_cents,
       (sum(amount_cents) OVER history)::BIGINT AS running_cents
FROM (
    SELECT source, clinic_id, client_id, invoice_date, invoice_id, sum(amount_cents)::BIGINT AS amount_cents
    FROM invoices GROUP BY ALL
)
WINDOW history AS (PARTITION BY source, clinic_id, client_id ORDER BY invoice_date NULLS FIRST, invoice_id)
