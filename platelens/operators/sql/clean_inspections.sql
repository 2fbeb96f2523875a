-- uses: clean_rows
SELECT src_seq, delivered_at, premise_id, name, address, inspection_date, result,
    violation, action, severity, code, critical_cnt, noncritical_cnt
FROM clean_rows
