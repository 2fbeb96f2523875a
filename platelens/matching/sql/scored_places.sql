-- uses: places, identity_crosswalk, venue_scores
SELECT p.place_key, p.name, p.address, count(v.premise_id) AS premises, min(score) AS lowest_score,
    CASE
        WHEN bool_or(bucket = 'avoid for now') THEN 'avoid for now'
        WHEN bool_or(bucket = 'caution') THEN 'caution'
        WHEN bool_or(bucket = 'safe') THEN 'safe'
    END AS worst_bucket
FROM places p
LEFT JOIN identity_crosswalk x ON x.place_key = p.place_key
LEFT JOIN venue_scores v ON v.premise_id = x.premise_id
GROUP BY p.place_key, p.name, p.address
