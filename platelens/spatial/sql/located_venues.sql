-- uses: venue_scores
SELECT * FROM venue_scores WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
