SELECT (row_number() OVER (
           ORDER BY clinic_id, source_id, amount_cents, invoice_date NULLS FIRST, client_id, vet_name NULLS FIRST
       ))::INT AS position,
       id, source, clinic_id, source_id, client_id, vet_name, amount_cents, invoice_date
FROM targets
WHERE entity = 'invoices' AND source = 'vet_system_one'
QUALIFY position <= 10
