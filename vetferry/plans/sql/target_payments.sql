SELECT id, clinic_id, invoice_id, amount_cents FROM targets WHERE entity = 'payments'
