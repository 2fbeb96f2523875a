-- uses: clean_rows, venue_scores
WITH usual AS (
    SELECT premise_id, lat AS usual_lat, lon AS usual_lon
    FROM clean_rows
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY premise_id, lat, lon
    QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY count(*) DESC, lat, lon) = 1
),
judged AS (
    SELECT *,
        CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) THEN
            round(2 * 6371000 * asin(least(1, sqrt(
                sin(radians(lat - usual_lat) / 2) ^ 2
                + cos(radians(lat)) * cos(radians(usual_lat)) * sin(radians(lon - usual_lon) / 2) ^ 2
            ))))::BIGINT
        END AS distance_m
    FROM usual JOIN venue_scores USING (premise_id)
)
SELECT premise_id,
    CASE WHEN lat IS NULL THEN 'missing' WHEN distance_m IS NULL THEN 'unusable' ELSE 'moved' END
        AS problem,
    usual_lat, usual_lon, distance_m
FROM judged
WHERE distance_m IS NULL OR distance_m > 250
