-- uses: clean_rows
WITH current_rows AS (
    SELECT *
    FROM clean_rows
    WHERE is_identified
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY premise_id, visit_date)
)
SELECT premise_id, visit_date,
    CASE
        WHEN bool_or(result = 'CLOSED') THEN 'CLOSED'
        WHEN bool_or(result = 'CONDITIONAL PASS') THEN 'CONDITIONAL PASS'
        WHEN bool_or(result = 'PASS') THEN 'PASS'
        ELSE 'OTHER'
    END AS result,
    count(*) AS row_count,
    sum(critical_cnt)::BIGINT AS critical,
    sum(noncritical_cnt)::BIGINT AS noncritical,
    count(DISTINCT nullif(code, '')) AS codes
FROM current_rows
GROUP BY premise_id, visit_date
