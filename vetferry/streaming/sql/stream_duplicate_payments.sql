SELECT source_system AS source, clinic_id, payment_id, count(*) AS row_count,
       sum(amount_cents)::BIGINT AS amount_cents, count(DISTINCT (invoice_id, amount_cents)) > 1 AS conflicting
FROM staged_payments
GROUP BY ALL
HAVING count(*) > 1
