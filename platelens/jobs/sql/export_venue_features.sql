-- uses: venue_builds
SELECT premise_id, CASE WHEN lat IS NOT NULL THEN 'Point' END AS geometry_type, lon, lat,
    name, address, latest_result, latest_date::VARCHAR AS latest_date, score::DOUBLE AS score,
    bucket, closed, conditional, critical, noncritical,
    coalesce(violation, '') AS violation,
    coalesce(action, '') AS action,
    coalesce(severity, '') AS severity,
    coalesce(code, '') AS code
FROM venue_builds
WHERE build = 'named'
