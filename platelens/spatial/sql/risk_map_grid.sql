-- uses: located_venues
SELECT cells_per_degree,
    floor(lon * cells_per_degree)::INT AS cell_x,
    floor(lat * cells_per_degree)::INT AS cell_y,
    count(*) AS venues,
    count(*) FILTER (bucket = 'caution') AS caution_venues,
    count(*) FILTER (bucket = 'avoid for now') AS avoid_venues,
    avg(score) AS mean_score
FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM located_venues)
GROUP BY ALL
