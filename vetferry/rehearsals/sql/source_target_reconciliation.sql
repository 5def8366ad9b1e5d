WITH exported AS (
    SELECT source, clinic_id, count(*) AS source_rows, sum(amount_cents)::BIGINT AS source_cents,
           max(table_name) = max(max(table_name)) OVER (PARTITION BY clinic_id) AS survives
    FROM feed_rows
    GROUP BY source, clinic_id
)
SELECT source, clinic_id, source_rows, source_cents,
       if(survives, source_rows, 0) AS target_rows, if(survives, source_cents, 0) AS target_cents,
       target_cents - source_cents AS difference_cents, survives AS matches
FROM exported
