-- uses: one_per_day
WITH compared AS (
    SELECT premise_id, inspection_date, s.name AS stored_name, f.name AS feed_name,
        concat_ws(
            ',',
            CASE WHEN s.name IS DISTINCT FROM f.name THEN 'name' END,
            CASE WHEN s.address IS DISTINCT FROM f.address THEN 'address' END,
            CASE WHEN s.result IS DISTINCT FROM f.result THEN 'result' END,
            CASE WHEN s.violation IS DISTINCT FROM f.violation THEN 'violation' END,
            CASE WHEN s.action IS DISTINCT FROM f.action THEN 'action' END,
            CASE WHEN s.severity IS DISTINCT FROM f.severity THEN 'severity' END,
            CASE WHEN s.code IS DISTINCT FROM f.code THEN 'code' END,
            CASE WHEN s.critical_cnt IS DISTINCT FROM f.critical_cnt THEN 'critical_cnt' END,
            CASE WHEN s.noncritical_cnt IS DISTINCT FROM f.noncritical_cnt
                THEN 'noncritical_cnt' END
        ) AS differing
    FROM stored_days s
    FULL JOIN one_per_day f USING (premise_id, inspection_date)
)
SELECT premise_id, inspection_date,
    CASE
        WHEN feed_name IS NULL THEN 'store_only'
        WHEN stored_name IS NULL THEN 'feed_only'
        WHEN differing = '' THEN 'same'
        ELSE 'changed'
    END AS state,
    CASE WHEN state = 'changed' THEN differing END AS changed_columns
FROM compared
