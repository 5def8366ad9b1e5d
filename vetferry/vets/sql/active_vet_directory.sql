SELECT * FROM active_vets
