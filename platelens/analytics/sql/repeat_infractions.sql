-- uses: citations
WITH counted AS (
    SELECT a.premise_id, a.code, a.visit_date, count(*) AS in_year
    FROM citations a
    JOIN citations b USING (premise_id, code)
    WHERE a.visit_date - b.visit_date BETWEEN 0 AND 365
    GROUP BY ALL
)
SELECT premise_id, code, count(*) AS citations, count(*) FILTER (in_year > 1) AS repeats,
    min(visit_date) AS first_day, max(visit_date) AS last_day, max(in_year) AS most_in_year
FROM counted
GROUP BY premise_id, code
HAVING repeats > 0
