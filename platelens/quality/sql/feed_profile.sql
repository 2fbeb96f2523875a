WITH names(column_name) AS (
    SELECT unnest([
        'establishment_id', 'establishment_name', 'establishment_address', 'inspection_date',
        'outcome', 'infraction_details', 'action', 'severity', 'infraction_code',
        'critical_infractions', 'noncritical_infractions', 'latitude', 'longitude'
    ])
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (src_seq, delivered_at) FROM inspection_feed)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
),
frequencies AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY column_name, cell)
SELECT column_name,
    ((SELECT count(*) FROM inspection_feed) - coalesce(sum(n), 0))::BIGINT AS nulls,
    coalesce(sum(n) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x1c-\x1f\x85]*')), 0)::BIGINT
        AS blanks,
    count(cell) AS distinct_values,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
