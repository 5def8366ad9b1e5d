SELECT source, clinic_id, count(*) AS invoice_count, sum(amount_cents)::BIGINT AS amount_cents,
       count(*) - count(vet_id) AS missing_vet, count(*) FILTER (amount_cents < 0) AS credit_notes,
       min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date
FROM invoices
GROUP BY ALL
