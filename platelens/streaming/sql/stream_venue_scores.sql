-- uses: venue_scores
SELECT * EXCLUDE (lat, lon) FROM venue_scores
