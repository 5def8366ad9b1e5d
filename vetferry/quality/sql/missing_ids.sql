SELECT coalesce(table_name, if(exported_at IS NULL, 'staged_' || entity, 'sys1_reexports')) AS table_name,
       source, clinic_id, source_id AS record_id, 'missing_id' AS code
FROM all_records
WHERE source_id IS NULL OR trim(source_id, ' ') = ''
