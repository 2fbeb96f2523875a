-- uses: latest_by_premise, recent_counters
SELECT premise_id, inspection_date AS last_stored_day,
    coalesce(closed, 0) AS closed,
    coalesce(conditional, 0) AS conditional,
    coalesce(critical, 0) AS critical,
    coalesce(noncritical, 0) AS noncritical,
    coalesce(recent_rows, 0) AS recent_rows
FROM latest_by_premise LEFT JOIN recent_counters USING (premise_id)
