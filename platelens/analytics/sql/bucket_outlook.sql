-- uses: clean_rows, venue_scores, ratings
-- Each venue is scored afresh on every day near the anniversary of one of its rows.
WITH builds AS (
    SELECT DISTINCT premise_id, visit_date + days::INT AS changes_on
    FROM clean_rows, range(365, 369) later(days)
    WHERE is_recent
),
seen AS (
    SELECT *, inspection_date >= changes_on + TIME '12:00' - INTERVAL 1 YEAR AS recent
    FROM builds
    JOIN clean_rows USING (premise_id)
    WHERE is_recent
),
counted AS (
    SELECT premise_id, changes_on,
        count(*) FILTER (recent AND result = 'CLOSED') AS closed,
        count(*) FILTER (recent AND result = 'CONDITIONAL PASS') AS conditional,
        sum(recent::INT * critical_cnt)::BIGINT AS critical,
        max(recent::INT) AS any_recent
    FROM seen
    GROUP BY premise_id, changes_on
)
SELECT premise_id, venue.score, venue.bucket, changes_on,
    ratings.score AS next_score, ratings.bucket AS next_bucket
FROM counted
JOIN ratings ON record
    = [least(closed, 1), least(conditional, 2), greatest(-20, least(critical, 20)), any_recent]
JOIN venue_scores venue USING (premise_id)
WHERE venue.bucket NOT IN ('safe', ratings.bucket)
QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY changes_on) = 1
