-- uses: typed_rows
SELECT *,
    inspection_date::DATE AS visit_date,
    name IS NOT NULL AND address IS NOT NULL AS is_named,
    stripped_name <> '' AND stripped_address <> '' AS is_identified,
    inspection_date >= TIMESTAMP '2024-08-29 12:00:00' AS is_recent
FROM typed_rows
WHERE inspection_date IS NOT NULL
