SELECT source, clinic_id, (row_number() OVER (PARTITION BY source, clinic_id ORDER BY id))::INT AS position,
       id, source_id, row_count, amount_cents, count(*) OVER (PARTITION BY source, clinic_id) AS population
FROM (
    SELECT source, clinic_id, id, source_id, count(*) AS row_count, sum(amount_cents)::BIGINT AS amount_cents
    FROM targets WHERE entity = 'invoices' GROUP BY ALL
)
QUALIFY position <= 5
