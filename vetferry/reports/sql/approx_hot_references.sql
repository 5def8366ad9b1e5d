SELECT *, (sum(estimated_rows) OVER (PARTITION BY entity))::BIGINT AS entity_rows
FROM (
    SELECT entity, source, clinic_id, parent_id, count(*) AS estimated_rows
    FROM records WHERE entity IN ('invoices', 'payments') GROUP BY ALL
)
QUALIFY estimated_rows * 200 >= entity_rows
