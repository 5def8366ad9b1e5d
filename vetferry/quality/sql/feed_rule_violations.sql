SELECT source, clinic_id, invoice_id, 'missing_date' AS code, NULL::VARCHAR AS value
FROM invoices WHERE invoice_date IS NULL
UNION ALL
SELECT source, clinic_id, invoice_id, 'invalid_date', invoice_date
FROM dated_invoices WHERE invoice_date IS NOT NULL AND day IS NULL
UNION ALL
SELECT 'vet_system_five', branch, number, 'negative_cents', cents::VARCHAR FROM sys5_charges WHERE cents < 0
UNION ALL
SELECT 'vet_system_five', branch, number, 'missing_credit_flag', NULL FROM sys5_charges WHERE is_credit IS NULL
