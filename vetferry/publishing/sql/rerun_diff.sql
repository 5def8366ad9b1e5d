WITH newest AS (
    SELECT * FROM sys1_reexports QUALIFY exported_at = max(exported_at) OVER (PARTITION BY clinic_id)
),
old_side AS (
    SELECT clinic_id, invoice_id, count(*) AS n, sum(amount_cents) AS cents,
           list_sort(list(row(client_id, vet_id, amount_cents, invoice_date))) AS content
    FROM sys1_invoices SEMI JOIN newest USING (clinic_id) GROUP BY ALL
),
new_side AS (
    SELECT clinic_id, invoice_id, count(*) AS n, sum(amount_cents) AS cents,
           list_sort(list(row(client_id, vet_id, amount_cents, invoice_date))) AS content
    FROM newest WHERE invoice_id IS NOT NULL GROUP BY ALL
)
SELECT clinic_id, invoice_id,
       CASE WHEN o.n IS NULL THEN 'added' WHEN e.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(e.n, 0) AS new_rows,
       (coalesce(e.cents, 0) - coalesce(o.cents, 0))::BIGINT AS delta_cents
FROM old_side o
FULL JOIN new_side e USING (clinic_id, invoice_id)
WHERE o.content IS DISTINCT FROM e.content
