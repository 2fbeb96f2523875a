-- uses: page_rows, clicks
WITH shown AS (
    SELECT c.*, src_seq, outcome, inspection_date
    FROM clicks c
    LEFT JOIN page_rows p ON p.place_key = c.place_key AND delivered_at <= clicked_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY inspection_date DESC NULLS LAST, src_seq
    ) = 1
)
SELECT request_id, place_key, src_seq AS shown_seq, outcome AS shown_outcome,
    EXISTS (
        SELECT 1
        FROM page_rows p
        WHERE p.place_key = s.place_key
            AND p.delivered_at > s.clicked_at
            AND p.inspection_date <= s.clicked_at
            AND (s.inspection_date IS NULL OR p.inspection_date > s.inspection_date)
    ) AS stale
FROM shown s
