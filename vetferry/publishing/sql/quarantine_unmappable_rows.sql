SELECT clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date, exported_at,
       concat_ws(',', if(invoice_id IS NULL, 'invoice_id', NULL), if(client_id IS NULL, 'client_id', NULL),
                 if(amount_cents IS NULL, 'amount_cents', NULL)) AS reason
FROM sys1_reexports
WHERE reason <> ''
