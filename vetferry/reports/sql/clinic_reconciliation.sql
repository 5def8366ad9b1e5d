SELECT source, clinic_id, count(*) AS invoice_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM invoices
GROUP BY ROLLUP (source, clinic_id)
