SELECT clinic_id, payment_id, invoice_id, amount_cents
FROM staged_payments
ANTI JOIN sys2_sales ON clinic = clinic_id AND document = invoice_id
WHERE source_system = 'vet_system_two'
