SELECT entity, code, count(*) AS affected_rows,
       (SELECT count(*) FROM records r
        WHERE r.entity = f.entity AND r.source = 'vet_system_three' AND r.clinic_id = 'central') AS published_rows
FROM findings f
WHERE source = 'vet_system_three'
GROUP BY entity, code
