-- uses: venue_scores, folded_texts
WITH plain AS (
    SELECT text,
        regexp_replace(folded, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS t
    FROM folded_texts
)
SELECT n.t AS chain_name, count(DISTINCT a.t) AS addresses, count(*) AS venues,
    avg(score) AS mean_score,
    count(*) FILTER (bucket = 'caution') AS caution_venues,
    count(*) FILTER (bucket = 'avoid for now') AS avoid_venues,
    first(premise_id ORDER BY score, premise_id) AS worst_premise_id
FROM venue_scores
JOIN plain n ON n.text = name
JOIN plain a ON a.text = address
WHERE n.t <> '' AND a.t <> ''
GROUP BY n.t
HAVING addresses >= 3
