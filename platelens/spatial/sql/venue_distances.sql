-- uses: located_venues
-- From each venue that is not safe to every venue within 500 metres, itself included.
SELECT a.premise_id, a.bucket, b.premise_id AS other_id, b.bucket AS other_bucket,
    b.score AS other_score,
    round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2
    ))))::BIGINT AS distance_m
FROM located_venues a
JOIN located_venues b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
WHERE a.bucket <> 'safe' AND distance_m <= 500
