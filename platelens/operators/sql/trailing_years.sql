-- uses: clean_inspections
SELECT * EXCLUDE (delivered_at)
FROM clean_inspections
WHERE inspection_date >= TIMESTAMP '2023-08-29 12:00:00'
