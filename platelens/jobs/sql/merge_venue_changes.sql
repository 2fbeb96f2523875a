-- uses: venue_builds
WITH releases AS (
    SELECT build, premise_id, score, bucket,
        (
            name, address, latest_date, latest_result, lat, lon,
            closed, conditional, critical, noncritical, score, bucket
        ) AS content
    FROM venue_builds
)
SELECT premise_id,
    CASE WHEN o.build IS NULL THEN 'insert' WHEN n.build IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.score AS old_score, o.bucket AS old_bucket, n.score AS new_score, n.bucket AS new_bucket
FROM (SELECT * FROM releases WHERE build = 'old') o
FULL JOIN (SELECT * FROM releases WHERE build = 'new') n USING (premise_id)
WHERE o.content IS DISTINCT FROM n.content
