SELECT entity, source, clinic_id, source_id, count(*) AS row_count,
       count(DISTINCT row(parent_id, name, vet_id, amount_cents, invoice_date)) AS variants,
       sum(amount_cents)::BIGINT AS amount_cents
FROM records
GROUP BY ALL
HAVING count(*) > 1
