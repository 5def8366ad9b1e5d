SELECT source, entity, code, count(*) AS affected_rows FROM findings GROUP BY ALL
