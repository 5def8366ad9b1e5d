WITH busy AS (
    SELECT source, clinic_id, year(day) * 12 + month(day) - 1 AS number, count(*) AS n
    FROM dated_invoices WHERE day IS NOT NULL AND table_name <> 'sys1_archive' GROUP BY ALL
),
months AS (
    SELECT source, clinic_id, number, coalesce(n, 0) AS invoice_count
    FROM (
        SELECT source, clinic_id, unnest(generate_series(min(number), max(number))) AS number
        FROM busy GROUP BY source, clinic_id
    )
    LEFT JOIN busy USING (source, clinic_id, number)
),
lines AS (
    SELECT source, clinic_id, avg(number) AS middle, avg(invoice_count) AS mean,
           if(count(*) = 1, 0, regr_slope(invoice_count, number)) AS slope
    FROM months GROUP BY ALL
)
SELECT source, clinic_id, printf('%04d-%02d', number // 12, number % 12 + 1) AS month, invoice_count,
       mean + slope * (number - middle) AS expected_count, slope
FROM months
JOIN lines USING (source, clinic_id)
