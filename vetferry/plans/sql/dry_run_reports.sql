WITH own AS (SELECT * FROM invoices LEFT JOIN active_vets USING (vet_id) WHERE source = 'vet_system_one'),
input_figures AS (
    SELECT count(*) AS row_count, count(DISTINCT clinic_id) AS clinic_count,
           coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
           count(*) FILTER (vet_id IS NULL) AS missing_vet, count(*) FILTER (amount_cents < 0) AS credit_notes
    FROM own
),
clinic_figures AS (
    SELECT clinic_id, sum(amount_cents)::BIGINT AS amount_cents,
           count(vet_name) AS with_vet, count(*) - count(vet_name) AS without_vet
    FROM own GROUP BY ALL
)
SELECT 'input' AS report, NULL::VARCHAR AS clinic_id, metric, value
FROM input_figures UNPIVOT (value FOR metric IN (row_count, clinic_count, amount_cents, missing_vet, credit_notes))
UNION ALL
SELECT 'inventory', clinic_id, entity, count(*) FROM records WHERE source = 'vet_system_one' GROUP BY ALL
UNION ALL
SELECT 'clinic', clinic_id, metric, value
FROM clinic_figures UNPIVOT (value FOR metric IN (amount_cents, with_vet, without_vet))
UNION ALL
SELECT 'total', NULL, 'amount_cents', amount_cents FROM input_figures
