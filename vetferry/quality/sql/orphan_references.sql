SELECT entity, source, clinic_id, parent_id, count(*) AS child_rows, sum(amount_cents)::BIGINT AS amount_cents
FROM checked_records
WHERE orphaned
GROUP BY ALL
