SELECT id, clinic_id, source_id, amount_cents, invoice_date, exported_at
FROM reexported_targets
SEMI JOIN newest_sound_exports USING (clinic_id, exported_at)
