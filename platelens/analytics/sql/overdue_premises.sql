-- uses: visit_gaps, venue_scores
WITH due AS (
    SELECT premise_id, visit_date AS last_visit, result AS last_result,
        (DATE '2025-08-29' - visit_date
            - CASE WHEN result IN ('CLOSED', 'CONDITIONAL PASS') THEN 30 ELSE 365 END)::INT
            AS days_overdue,
        bucket
    FROM visit_gaps JOIN venue_scores USING (premise_id)
    WHERE gap IS NULL
)
SELECT *,
    row_number() OVER (
        ORDER BY CASE last_result WHEN 'CLOSED' THEN 0 WHEN 'CONDITIONAL PASS' THEN 1 ELSE 2 END,
            days_overdue DESC, premise_id
    ) AS priority_no
FROM due
WHERE days_overdue > 0
