-- uses: clean_rows, inspection_visits
SELECT premise_id, visit_date AS closed_on, name, address, delivered_at AS alerted_at,
    v.result <> 'CLOSED' AS withdrawn
FROM clean_rows c
JOIN inspection_visits v USING (premise_id, visit_date)
WHERE is_identified AND c.result = 'CLOSED'
QUALIFY row_number() OVER (PARTITION BY premise_id, visit_date ORDER BY delivered_at, src_seq) = 1
