-- uses: inspection_visits, venue_scores, ratings
WITH counted AS (
    SELECT premise_id,
        count(*) FILTER (recent AND result = 'CLOSED') AS closed,
        count(*) FILTER (recent AND result = 'CONDITIONAL PASS') AS conditional,
        sum(recent::INT * critical)::BIGINT AS critical,
        max(recent::INT) AS any_recent
    FROM (SELECT *, visit_date > DATE '2024-08-29' AS recent FROM inspection_visits)
    GROUP BY premise_id
),
rated AS (
    SELECT premise_id, closed, conditional, critical, score AS visit_score, bucket AS visit_bucket
    FROM counted
    JOIN ratings ON record
        = [least(closed, 1), least(conditional, 2), greatest(-20, least(critical, 20)), any_recent]
)
SELECT rated.*, score AS row_score, bucket AS row_bucket
FROM rated JOIN venue_scores USING (premise_id)
