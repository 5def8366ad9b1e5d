SELECT entity, clinic_id, count(*) AS row_count, count(DISTINCT id) AS unique_ids FROM targets GROUP BY ALL
