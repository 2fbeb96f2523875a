-- uses: venue_distances
SELECT premise_id,
    (row_number() OVER (PARTITION BY premise_id ORDER BY distance_m, other_id))::INT AS rank_no,
    other_id AS safe_premise_id, other_score AS safe_score, distance_m
FROM venue_distances
WHERE bucket = 'avoid for now' AND other_bucket = 'safe'
QUALIFY rank_no <= 3
