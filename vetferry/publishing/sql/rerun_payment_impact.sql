WITH before_rerun AS (SELECT clinic_id, invoice_id FROM invoices WHERE source = 'vet_system_one'),
after_rerun AS (
    SELECT clinic_id, invoice_id FROM sys1_archive
    UNION ALL
    SELECT clinic_id, invoice_id FROM sys1_invoices ANTI JOIN newest_sound_exports USING (clinic_id)
    UNION ALL
    SELECT clinic_id, invoice_id FROM sys1_reexports SEMI JOIN newest_sound_exports USING (clinic_id, exported_at)
),
effects AS (
    SELECT *, 'orphaned' AS effect FROM (FROM before_rerun EXCEPT FROM after_rerun)
    UNION ALL
    SELECT *, 'resolved' FROM (FROM after_rerun EXCEPT FROM before_rerun)
)
SELECT clinic_id, payment_id, invoice_id, amount_cents, effect
FROM staged_payments
JOIN effects USING (clinic_id, invoice_id)
WHERE source_system = 'vet_system_one'
