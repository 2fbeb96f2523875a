-- uses: venue_distances, located_venues
WITH RECURSIVE hops AS MATERIALIZED (
    SELECT premise_id, other_id FROM venue_distances WHERE other_bucket <> 'safe' AND distance_m <= 150
),
reached(premise_id, origin) AS (
    SELECT premise_id, premise_id FROM hops GROUP BY premise_id HAVING min(other_id) = premise_id
    UNION
    SELECT other_id, origin FROM reached JOIN hops USING (premise_id) WHERE other_id > origin
),
members AS (SELECT premise_id, min(origin) AS hotspot_id FROM reached GROUP BY premise_id)
SELECT premise_id, hotspot_id, count(*) OVER hotspot AS venues,
    count(*) FILTER (bucket = 'avoid for now') OVER hotspot AS avoid_venues
FROM members JOIN located_venues USING (premise_id)
WINDOW hotspot AS (PARTITION BY hotspot_id)
QUALIFY venues >= 3
