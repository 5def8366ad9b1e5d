WITH replacing AS (SELECT * FROM targets WHERE source = 'vet_system_four' AND clinic_id = 'central'),
stored AS (
    SELECT * FROM targets ANTI JOIN replacing USING (entity, clinic_id) WHERE source = 'vet_system_two'
    UNION ALL
    SELECT * FROM replacing
)
SELECT entity, clinic_id, count(*) AS row_count, sum(amount_cents)::BIGINT AS amount_cents,
       min(id) AS min_id, max(id) AS max_id
FROM stored
GROUP BY ALL
