WITH archived AS (
    SELECT a.*,
           EXISTS (SELECT 1 FROM sys1_invoices c
                   WHERE c.clinic_id = a.clinic_id AND c.invoice_id = a.invoice_id) AS in_both,
           (SELECT min(c.day) FROM dated_invoices c
            WHERE c.table_name = 'sys1_invoices' AND c.clinic_id = a.clinic_id) AS first_day
    FROM dated_invoices a
    WHERE table_name = 'sys1_archive'
)
SELECT clinic_id, count(*) AS archive_rows, count(DISTINCT invoice_id) FILTER (in_both) AS shared_ids,
       coalesce(sum(amount_cents) FILTER (in_both), 0)::BIGINT AS shared_cents,
       min(first_day)::VARCHAR AS first_current_date, count(*) FILTER (day >= first_day) AS not_older,
       shared_ids = 0 AND not_older = 0 AS passed
FROM archived
GROUP BY clinic_id
