-- uses: clean_rows
WITH candidates AS (
    SELECT *,
        (name, address, result, violation, action, severity, code, critical_cnt, noncritical_cnt)
            AS content
    FROM clean_rows
    WHERE is_named
    QUALIFY row_number() OVER (
        PARTITION BY premise_id, visit_date, delivered_at ORDER BY inspection_date, src_seq DESC
    ) = 1
),
openers AS (
    SELECT *
    FROM candidates
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY premise_id, visit_date ORDER BY delivered_at)
)
SELECT premise_id, name, address, visit_date AS inspection_date, result,
    violation, action, severity, code, critical_cnt, noncritical_cnt,
    (row_number() OVER versions)::INT AS version_no,
    delivered_at AS valid_from,
    lead(delivered_at) OVER versions AS valid_to
FROM openers
WINDOW versions AS (PARTITION BY premise_id, visit_date ORDER BY delivered_at)
