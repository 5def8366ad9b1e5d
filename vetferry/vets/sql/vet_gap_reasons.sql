SELECT source, clinic_id,
       CASE WHEN i.vet_id IS NULL THEN 'missing'
            WHEN v.vet_id IS NULL AND i.vet_id = 'UNKNOWN' THEN 'unknown'
            WHEN v.vet_id IS NULL THEN 'unlisted'
            WHEN NOT coalesce(active, false) THEN 'inactive'
            WHEN name IS NULL THEN 'unnamed'
            ELSE 'named' END AS reason,
       count(*) AS invoice_count, sum(amount_cents)::BIGINT AS amount_cents
FROM invoices i
LEFT JOIN latest_vets v ON v.vet_id = i.vet_id
GROUP BY ALL
