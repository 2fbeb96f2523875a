-- uses: clean_rows
WITH delivered AS (
    SELECT premise_id, name, address, visit_date AS inspection_date, result,
        violation, action, severity, code, critical_cnt, noncritical_cnt, delivered_at
    FROM clean_rows
    WHERE is_named
    QUALIFY row_number() OVER (
        PARTITION BY premise_id, visit_date
        ORDER BY delivered_at DESC, clean_rows.inspection_date, src_seq DESC
    ) = 1
)
SELECT * FROM delivered
UNION ALL BY NAME
SELECT * FROM stored_days ANTI JOIN delivered USING (premise_id, inspection_date)
