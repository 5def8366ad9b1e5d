SELECT id, source, clinic_id, source_id, client_id, vet_name, amount_cents, invoice_date
FROM (
    SELECT * FROM targets
    WHERE entity = 'invoices'
      AND NOT (table_name = 'sys1_invoices' AND clinic_id IN (SELECT clinic_id FROM newest_sound_exports))
    UNION ALL
    SELECT * FROM reexported_targets SEMI JOIN newest_sound_exports USING (clinic_id, exported_at)
)
