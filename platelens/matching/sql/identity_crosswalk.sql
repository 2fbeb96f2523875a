-- uses: page_rows
SELECT premise_id, place_key, count(*) AS row_count,
    count(*) OVER (PARTITION BY premise_id) AS places_of_premise,
    count(*) OVER (PARTITION BY place_key) AS premises_of_place
FROM page_rows
WHERE inspection_date IS NOT NULL
GROUP BY premise_id, place_key
