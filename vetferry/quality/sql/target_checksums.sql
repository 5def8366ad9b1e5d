WITH cells AS (
    SELECT entity, clinic_id,
           CASE entity
               WHEN 'clients' THEN [id, clinic_id, name]
               WHEN 'pets' THEN [id, clinic_id, client_id, name]
               WHEN 'payments' THEN [id, clinic_id, invoice_id, amount_cents::VARCHAR]
               ELSE [id, source, clinic_id, source_id, client_id, vet_name, amount_cents::VARCHAR, invoice_date]
           END AS cells
    FROM targets
)
SELECT entity, clinic_id, count(*) AS row_count,
       sum(('0x' || md5(array_to_string([coalesce(length(cell) || ':' || cell, '-') FOR cell IN cells], ''))[1:15])
           ::BIGINT)::VARCHAR AS checksum
FROM cells
GROUP BY ALL
