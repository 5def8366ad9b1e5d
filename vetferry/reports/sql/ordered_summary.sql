WITH own AS (SELECT * FROM targets WHERE source = 'vet_system_five'),
lines AS (
    SELECT 'inventory' AS report, entity AS label, clinic_id, count(*) AS row_count, count(DISTINCT id) AS unique_ids
    FROM own GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'coverage' AS report, source AS label, clinic_id, count(*) AS row_count,
           count(vet_name) AS with_vet, count(*) - count(vet_name) AS without_vet,
           min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date
    FROM own WHERE entity = 'invoices' GROUP BY ALL
)
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY label, clinic_id))::INT AS position,
       * EXCLUDE (report)
FROM lines
QUALIFY position <= 20
