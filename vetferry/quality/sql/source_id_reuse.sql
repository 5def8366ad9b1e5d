SELECT source, entity, count(*) AS source_ids, count(*) FILTER (users > 1) AS reused_ids,
       max(users) AS max_clinics, sum(users)::BIGINT AS stable_ids
FROM (SELECT source, entity, source_id, count(DISTINCT clinic_id) AS users FROM records GROUP BY ALL)
GROUP BY ALL
