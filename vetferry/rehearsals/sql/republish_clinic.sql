WITH rerun AS (
    SELECT * FROM reexported_targets
    SEMI JOIN newest_sound_exports USING (clinic_id, exported_at)
    WHERE clinic_id = 'central'
)
SELECT id, source, clinic_id, source_id, client_id, vet_name, amount_cents, invoice_date
FROM (
    SELECT * FROM targets ANTI JOIN rerun USING (clinic_id) WHERE table_name = 'sys1_invoices'
    UNION ALL
    SELECT * FROM rerun
)
