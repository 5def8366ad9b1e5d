WITH numbers AS (
    SELECT *,
           regexp_extract(invoice_date, '^ *([0-9]{1,4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,4})(?:[ T][0-9:.]*)?\s*$',
                          ['a', 'b', 'c']) AS n
    FROM dated_invoices
    WHERE invoice_date IS NOT NULL AND day IS NULL
),
readings AS (
    SELECT *,
           if(length(n.a) = 4 AND n.a > '0000', try(make_date(n.a::INT, n.b::INT, n.c::INT)), NULL) AS year_first,
           if(length(n.c) = 4 AND n.c > '0000', try(make_date(n.c::INT, n.b::INT, n.a::INT)), NULL) AS day_first,
           if(length(n.c) = 4 AND n.c > '0000', try(make_date(n.c::INT, n.a::INT, n.b::INT)), NULL) AS month_first
    FROM numbers
),
habits AS (
    SELECT *,
           bool_or(day_first IS NOT NULL AND month_first IS NULL) OVER books AS writes_day_first,
           bool_or(month_first IS NOT NULL AND day_first IS NULL) OVER books AS writes_month_first
    FROM readings
    WINDOW books AS (PARTITION BY source, clinic_id)
)
SELECT source, clinic_id, invoice_id, invoice_date,
       CASE WHEN year_first IS NOT NULL THEN 'year_first'
            WHEN coalesce(day_first, month_first) IS NULL THEN 'unreadable'
            WHEN month_first IS NULL OR day_first = month_first THEN 'day_first'
            WHEN day_first IS NULL THEN 'month_first'
            WHEN writes_day_first = writes_month_first THEN 'ambiguous'
            WHEN writes_day_first THEN 'day_first'
            ELSE 'month_first' END AS basis,
       (CASE basis WHEN 'year_first' THEN year_first WHEN 'day_first' THEN day_first
                   WHEN 'month_first' THEN month_first END)::VARCHAR AS suggested_date
FROM habits
