WITH billed AS (
    SELECT source, clinic_id, invoice_id, count(*) AS n, sum(amount_cents)::BIGINT AS cents FROM invoices GROUP BY ALL
),
paid AS (
    SELECT source_system AS source, clinic_id, invoice_id, count(*) AS n, sum(amount_cents)::BIGINT AS cents
    FROM staged_payments GROUP BY ALL
)
SELECT source, clinic_id, invoice_id, coalesce(b.n, 0) AS invoice_rows, coalesce(p.n, 0) AS payment_rows,
       coalesce(b.cents, 0) AS billed_cents, coalesce(p.cents, 0) AS paid_cents,
       billed_cents - paid_cents AS balance_cents,
       CASE WHEN b.n IS NULL THEN 'no_invoice'
            WHEN balance_cents > 0 THEN 'open'
            WHEN balance_cents = 0 THEN 'settled'
            ELSE 'credit' END AS status
FROM billed b
FULL JOIN paid p USING (source, clinic_id, invoice_id)
