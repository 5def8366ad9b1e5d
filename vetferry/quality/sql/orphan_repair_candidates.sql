WITH parents AS (
    SELECT DISTINCT kind AS parent_kind, source, clinic_id, source_id,
           translate(trim(source_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM records
),
orphans AS (
    SELECT DISTINCT entity, parent_kind, source, clinic_id, parent_id,
           translate(trim(parent_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM checked_records
    WHERE orphaned AND trim(parent_id, ' ') <> ''
)
SELECT entity, source, clinic_id, parent_id, count(source_id) AS near_matches,
       CASE WHEN count(source_id) = 1 THEN min(source_id) END AS suggested_id,
       (SELECT count(*) FROM parents p
        WHERE p.parent_kind = o.parent_kind AND p.source = o.source AND p.source_id = o.parent_id) AS other_clinics
FROM orphans o
LEFT JOIN parents USING (parent_kind, source, clinic_id, folded)
GROUP BY entity, o.parent_kind, o.source, clinic_id, o.parent_id
