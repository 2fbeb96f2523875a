-- uses: clean_rows
SELECT premise_id,
    count(*) FILTER (result = 'CLOSED') AS closed,
    count(*) FILTER (result = 'CONDITIONAL PASS') AS conditional,
    sum(critical_cnt)::BIGINT AS critical,
    sum(noncritical_cnt)::BIGINT AS noncritical,
    count(*) AS recent_rows
FROM clean_rows
WHERE is_recent
GROUP BY premise_id
