SELECT l.vet_id, l.name, l.active, l.updated_at, l.revision, count(*) AS version_count,
       bool_or(v.updated_at IS NOT DISTINCT FROM l.updated_at AND v.revision IS NOT DISTINCT FROM l.revision
               AND (v.name IS DISTINCT FROM l.name OR v.active IS DISTINCT FROM l.active)) AS contested
FROM latest_vets l
JOIN vet_versions v USING (vet_id)
GROUP BY ALL
