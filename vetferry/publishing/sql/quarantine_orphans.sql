SELECT entity, source, clinic_id, source_id, parent_id, amount_cents,
       if(orphaned, 'no_' || parent_kind, 'invoice_quarantined') AS reason
FROM checked_records r
WHERE orphaned OR entity = 'payments' AND NOT EXISTS (
    SELECT 1 FROM checked_records i
    WHERE i.entity = 'invoices' AND NOT i.orphaned
      AND i.source = r.source AND i.clinic_id = r.clinic_id AND i.source_id = r.parent_id
)
