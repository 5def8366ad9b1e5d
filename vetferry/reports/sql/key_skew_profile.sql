WITH counts AS (
    SELECT source, 'clinic_id' AS key_name, clinic_id AS key_value, count(*) AS row_count FROM invoices GROUP BY ALL
    UNION ALL
    SELECT source, 'vet_id', vet_id, count(*) FROM invoices GROUP BY ALL
)
SELECT source, key_name,
       (row_number() OVER (per_key ORDER BY row_count DESC, key_value NULLS FIRST))::INT AS position,
       key_value, row_count, row_count / sum(row_count) OVER per_key AS share, count(*) OVER per_key AS value_count
FROM counts
WINDOW per_key AS (PARTITION BY source, key_name)
QUALIFY position <= 5
