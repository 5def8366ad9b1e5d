SELECT id, clinic_id, name FROM targets WHERE entity = 'clients'
