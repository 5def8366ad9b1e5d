SELECT id, source, clinic_id, source_id, client_id, vet_name, amount_cents, invoice_date
FROM targets
WHERE entity = 'invoices'
