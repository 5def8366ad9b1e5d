SELECT vet_id, count(DISTINCT clinic_id) AS clinic_count, count(*) AS invoice_count,
       sum(amount_cents)::BIGINT AS amount_cents, min(day)::VARCHAR AS first_date, max(day)::VARCHAR AS last_date
FROM dated_invoices
ANTI JOIN vet_versions USING (vet_id)
WHERE upper(trim(vet_id, ' ')) NOT IN ('', 'UNKNOWN')
GROUP BY ALL
