SELECT entity, clinic_id, id AS record_id, code
FROM findings
JOIN stable_ids USING (source, clinic_id, kind, source_id)
