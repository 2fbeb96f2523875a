-- uses: typed_rows
SELECT
    count(*) AS raw_rows,
    count(*) FILTER (inspection_date IS NULL) AS bad_date_rows,
    count(*) FILTER (inspection_date < TIMESTAMP '2023-08-29 12:00:00') AS too_old_rows,
    count(*) FILTER (inspection_date >= TIMESTAMP '2023-08-29 12:00:00') AS kept_rows,
    count(*) FILTER (name IS NOT NULL AND address IS NOT NULL) AS slim_rows,
    count(*) FILTER (name <> '' AND address <> '') AS page_rows
FROM typed_rows
