-- uses: inspection_visits
WITH decided AS (
    SELECT premise_id, visit_date, result,
        count(*) FILTER (result <> 'CLOSED') OVER in_order AS passes,
        lead(visit_date) OVER in_order AS next_date,
        lead(result) OVER in_order AS next_result
    FROM inspection_visits
    WHERE visit_date <= DATE '2025-08-29' AND result <> 'OTHER'
    WINDOW in_order AS (PARTITION BY premise_id ORDER BY visit_date)
)
SELECT premise_id, min(visit_date) AS closed_on, count(*) AS closed_visits,
    last(next_date ORDER BY visit_date) AS reopened_on,
    last(next_result ORDER BY visit_date) AS reopened_as,
    (coalesce(reopened_on, DATE '2025-08-29') - closed_on)::INT AS days_closed
FROM decided
WHERE result = 'CLOSED'
GROUP BY premise_id, passes
