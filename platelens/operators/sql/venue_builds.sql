-- uses: clean_rows, ratings
-- The venues of each build that a named query reports on.
WITH builds(build, as_of, named_only, delivered_only, years) AS (
    VALUES
        ('all', TIMESTAMP '2025-08-29 12:00:00', false, false, 1000),
        ('named', TIMESTAMP '2025-08-29 12:00:00', true, false, 1000),
        ('old', TIMESTAMP '2025-07-29 12:00:00', true, true, 2),
        ('new', TIMESTAMP '2025-08-29 12:00:00', true, true, 2),
        ('daily', TIMESTAMP '2025-08-27 12:00:00', true, true, 1000),
        ('daily', TIMESTAMP '2025-08-28 12:00:00', true, true, 1000),
        ('daily', TIMESTAMP '2025-08-29 12:00:00', true, true, 1000)
),
seen AS (
    SELECT *, (inspection_date >= as_of - INTERVAL 1 YEAR)::INT AS recent
    FROM builds
    JOIN clean_rows
        ON (is_named OR NOT named_only)
        AND (delivered_at <= as_of OR NOT delivered_only)
        AND inspection_date >= as_of - to_years(years)
),
latest AS (
    SELECT build, as_of, premise_id, name, address, lat, lon, violation, action, severity, code,
        visit_date AS latest_date,
        result AS latest_result,
        (sum(recent * (result = 'CLOSED')::INT) OVER premise)::BIGINT AS closed,
        (sum(recent * (result = 'CONDITIONAL PASS')::INT) OVER premise)::BIGINT AS conditional,
        (sum(recent * critical_cnt) OVER premise)::BIGINT AS critical,
        (sum(recent * noncritical_cnt) OVER premise)::BIGINT AS noncritical,
        max(recent) OVER premise AS any_recent,
        count(*) OVER premise AS inspection_rows
    FROM seen
    WINDOW premise AS (PARTITION BY build, as_of, premise_id)
    QUALIFY row_number() OVER (premise ORDER BY inspection_date DESC, src_seq) = 1
)
SELECT latest.*, score, bucket
FROM latest
JOIN ratings ON record
    = [least(closed, 1), least(conditional, 2), greatest(-20, least(critical, 20)), any_recent]
