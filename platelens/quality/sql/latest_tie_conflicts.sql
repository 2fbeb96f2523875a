-- uses: clean_rows
WITH last_day AS (
    SELECT * FROM clean_rows WHERE is_named
    QUALIFY visit_date = max(visit_date) OVER (PARTITION BY premise_id)
)
SELECT premise_id, visit_date AS latest_date, count(*) AS day_rows,
    first(src_seq ORDER BY inspection_date DESC, src_seq) AS venue_seq,
    first(result ORDER BY inspection_date DESC, src_seq) AS venue_result,
    first(src_seq ORDER BY inspection_date, src_seq DESC) AS table_seq,
    first(result ORDER BY inspection_date, src_seq DESC) AS table_result
FROM last_day
GROUP BY premise_id, visit_date
HAVING venue_result <> table_result
