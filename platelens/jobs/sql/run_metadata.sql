-- uses: clean_rows
SELECT window_years, '2025-08-29T12:00:00+00:00' AS updated_at, 'inspection_feed' AS source_url,
    (
        SELECT count(DISTINCT premise_id)
        FROM clean_rows
        WHERE is_named AND (cutoff IS NULL OR inspection_date >= cutoff)
    ) AS total_venues,
    cutoff::DATE::VARCHAR AS window_start,
    '2025-08-29' AS window_end
FROM (VALUES (0, NULL), (2, TIMESTAMP '2023-08-29 12:00:00')) runs(window_years, cutoff)
