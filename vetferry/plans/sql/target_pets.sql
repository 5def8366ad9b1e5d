SELECT id, clinic_id, client_id, name FROM targets WHERE entity = 'pets'
