-- uses: typed_rows
SELECT coalesce(outcome, '') AS outcome, count(*) AS row_count, result, status,
    status = CASE result
        WHEN 'PASS' THEN 'ok' WHEN 'CONDITIONAL PASS' THEN 'warn' WHEN 'CLOSED' THEN 'bad'
        ELSE 'none'
    END AS agrees
FROM typed_rows
GROUP BY ALL
