-- uses: venue_builds
SELECT premise_id, name, address, latest_date, latest_result, lat, lon,
    closed, conditional, critical, noncritical, score, bucket
FROM venue_builds
WHERE build = 'all'
