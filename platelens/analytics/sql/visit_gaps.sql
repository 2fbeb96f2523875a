-- uses: inspection_visits
SELECT premise_id, visit_date, result,
    coalesce(lead(result) OVER in_order, 'NONE') AS next_result,
    (lead(visit_date) OVER in_order - visit_date)::INT AS gap
FROM inspection_visits
WHERE visit_date <= DATE '2025-08-29'
WINDOW in_order AS (PARTITION BY premise_id ORDER BY visit_date)
