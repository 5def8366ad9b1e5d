WITH billed AS (
    SELECT source, clinic_id, invoice_id, sum(amount_cents) AS cents, DATE '2025-01-01' - min(day) AS age
    FROM dated_invoices GROUP BY ALL
),
paid AS (
    SELECT source_system AS source, clinic_id, invoice_id, sum(amount_cents) AS cents
    FROM staged_payments GROUP BY ALL
)
SELECT source, clinic_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age > 90 THEN 'over_90' ELSE 'undated' END AS bucket,
       count(*) AS open_invoices, sum(b.cents - coalesce(p.cents, 0))::BIGINT AS open_cents
FROM billed b
LEFT JOIN paid p USING (source, clinic_id, invoice_id)
WHERE b.cents > coalesce(p.cents, 0)
GROUP BY ALL
