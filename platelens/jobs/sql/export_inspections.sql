-- uses: clean_rows
SELECT
    row_number() OVER (ORDER BY premise_id, clean_rows.inspection_date DESC, src_seq) AS row_no,
    premise_id, name, address,
    strftime(inspection_date, '%Y-%m-%d %H:%M:%S+00:00') AS inspection_date,
    result,
    coalesce(violation, '') AS violation,
    coalesce(action, '') AS action,
    coalesce(severity, '') AS severity,
    coalesce(code, '') AS code,
    critical_cnt, noncritical_cnt
FROM clean_rows
WHERE is_named
