-- uses: venue_scores
WITH ranked AS (
    SELECT premise_id, bucket, score,
        row_number() OVER (PARTITION BY bucket ORDER BY sha1('2025-08|' || premise_id), premise_id)
            AS position,
        count(*) OVER (PARTITION BY bucket) AS venues,
        ceil(venues / CASE bucket WHEN 'safe' THEN 50 WHEN 'caution' THEN 5 ELSE 2 END) AS drawn
    FROM venue_scores
)
SELECT premise_id, bucket, score, venues / drawn AS weight FROM ranked WHERE position <= drawn
