-- uses: venue_builds
SELECT as_of::DATE AS run_date, bucket, count(*) AS venues, sum(score)::BIGINT AS score_sum,
    sum(inspection_rows)::BIGINT AS inspection_rows
FROM venue_builds
WHERE build = 'daily'
GROUP BY as_of, bucket
