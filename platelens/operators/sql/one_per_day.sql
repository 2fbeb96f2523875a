-- uses: clean_rows
SELECT premise_id, name, address, visit_date AS inspection_date, result,
    violation, action, severity, code, critical_cnt, noncritical_cnt
FROM clean_rows
WHERE is_named
QUALIFY row_number() OVER (
    PARTITION BY premise_id, visit_date ORDER BY clean_rows.inspection_date, src_seq DESC
) = 1
