-- uses: clean_rows
WITH coded AS (SELECT *, year(visit_date)::INT AS inspection_year FROM clean_rows WHERE code <> ''),
counted AS (
    SELECT inspection_year, code, count(DISTINCT (premise_id, visit_date)) AS citations,
        count(DISTINCT premise_id) AS premises
    FROM coded
    GROUP BY inspection_year, code
),
wordings AS (
    SELECT inspection_year, code, violation AS usual_text
    FROM coded
    WHERE NOT regexp_full_match(violation, '[\pZ\t-\r\x1c-\x1f\x85]*')
    GROUP BY inspection_year, code, violation
    QUALIFY row_number() OVER (
        PARTITION BY inspection_year, code ORDER BY count(*) DESC, violation
    ) = 1
)
SELECT inspection_year,
    (row_number() OVER (PARTITION BY inspection_year ORDER BY citations DESC, code))::INT AS rank_no,
    code, citations, premises, usual_text
FROM counted LEFT JOIN wordings USING (inspection_year, code)
QUALIFY rank_no <= 10
