SELECT vet_id, name AS vet_name, updated_at, revision FROM latest_vets WHERE active
