SELECT *,
       CASE WHEN input_rows = 0 THEN 'empty' WHEN faulty_rows * 50 <= input_rows THEN 'published' ELSE 'held' END
           AS status,
       CASE WHEN status = 'published' THEN input_rows ELSE 0 END AS published_rows
FROM (
    SELECT clinic_id, count(entity) AS input_rows, count(*) FILTER (repeated OR orphaned) AS faulty_rows
    FROM clinics
    LEFT JOIN checked_records USING (clinic_id)
    GROUP BY ALL
)
