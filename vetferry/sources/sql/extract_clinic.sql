SELECT entity, source, clinic_id, source_id AS record_id, parent_id, name, amount_cents, invoice_date
FROM records
WHERE clinic_id = '0042'
