-- uses: typed_rows
SELECT name, address, inspection_date::DATE::VARCHAR AS inspection_date, outcome AS result
FROM typed_rows
WHERE name IS NOT NULL AND address IS NOT NULL
