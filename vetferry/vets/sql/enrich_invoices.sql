SELECT i.*, vet_name, clinic_name
FROM invoices i
LEFT JOIN active_vets USING (vet_id)
LEFT JOIN clinics USING (clinic_id)
