SELECT source AS feed, count(clinic_id) AS row_count, count(DISTINCT clinic_id) AS clinic_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
       count(clinic_id) - count(vet_id) AS missing_vet, count(*) FILTER (amount_cents < 0) AS credit_notes,
       min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date
FROM (SELECT 'vet_system_' || unnest(['one', 'two', 'three', 'four', 'five']) AS source)
LEFT JOIN invoices USING (source)
GROUP BY ALL
