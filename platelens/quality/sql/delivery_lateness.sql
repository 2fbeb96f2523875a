-- uses: typed_rows
WITH lagged AS (
    SELECT delivered_at,
        (delivered_at::DATE - inspection_date::DATE)::INT AS days,
        premise_id || inspection_date::DATE::VARCHAR AS visit,
        delivered_at > min(delivered_at) OVER (PARTITION BY visit) AS restated
    FROM typed_rows
)
SELECT delivered_at, count(*) AS row_count, count(days) AS dated_rows,
    count(*) FILTER (days > 7) AS late_rows,
    list_sort(list(days) FILTER (days IS NOT NULL))[(count(days) + 1) // 2] AS median_lag,
    max(days) AS max_lag,
    count(DISTINCT visit) FILTER (NOT restated) AS new_days,
    count(DISTINCT visit) FILTER (restated) AS restated_days
FROM lagged
GROUP BY delivered_at
