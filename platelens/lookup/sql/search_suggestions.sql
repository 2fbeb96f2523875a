-- uses: places, folded_texts
-- DuckDB measures edit distance in bytes, so each pair is first recoded to one byte per character.
WITH asked AS (
    SELECT folded AS folded_q, count(DISTINCT request_id) AS requests
    FROM search_requests JOIN folded_texts ON text = q
    WHERE folded <> ''
    GROUP BY folded
),
missed AS (
    SELECT * FROM asked
    ANTI JOIN places ON contains(folded_name, folded_q) OR contains(folded_address, folded_q)
),
compared AS (
    SELECT folded_q, folded_name AS suggestion, holders,
        array_to_string(list_distinct(string_split(folded_q || folded_name, '')), '') AS letters,
        array_to_string(list_transform(range(length(letters)), lambda i: chr(i::INT + 1)), '')
            AS codes
    FROM missed
    JOIN (SELECT folded_name, count(*) AS holders FROM places GROUP BY folded_name)
        ON length(folded_name) BETWEEN length(folded_q) - 2 AND length(folded_q) + 2
    WHERE levenshtein(folded_q, folded_name) <= 8
),
nearest AS (
    SELECT folded_q, suggestion,
        levenshtein(translate(folded_q, letters, codes), translate(suggestion, letters, codes))::INT
            AS edits
    FROM compared
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY folded_q ORDER BY edits, holders DESC, suggestion) = 1
)
SELECT folded_q, requests, suggestion, edits FROM missed LEFT JOIN nearest USING (folded_q)
