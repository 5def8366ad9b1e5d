SELECT DISTINCT source, clinic_id, kind, source_id, id FROM targets
