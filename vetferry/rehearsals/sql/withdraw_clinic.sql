SELECT entity, clinic_id, count(*) AS row_count, sum(amount_cents)::BIGINT AS amount_cents
FROM records
WHERE source = 'vet_system_one' AND clinic_id <> 'east/2'
GROUP BY ALL
