SELECT *, 1 AS rn
FROM stored_days
QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY premise_id)
