SELECT *, (sum(net_cents) OVER (PARTITION BY source, clinic_id ORDER BY month))::BIGINT AS running_cents
FROM (
    SELECT source, clinic_id, if(day IS NULL, 'undated', invoice_date[1:7]) AS month, count(*) AS invoice_count,
           sum(greatest(amount_cents, 0))::BIGINT AS charges_cents,
           sum(least(amount_cents, 0))::BIGINT AS credits_cents, sum(amount_cents)::BIGINT AS net_cents
    FROM dated_invoices
    GROUP BY ALL
)
